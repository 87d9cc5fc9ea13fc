"""Build the lake: read each source, validate its table's key, and write the table."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from landfall.model.lake import COMPLETE, STARTED, Lake
from landfall.model.tables import (
    AIRPORT,
    ARRIVALS,
    CALENDAR,
    COUNTRY,
    DEMOGRAPHICS,
    REGION,
    TABLES,
    Table,
)
from landfall.operators.joins import union_all
from landfall.parallel import run_in_parallel
from landfall.quality.keys import KeyCheck, check_key, compute_key_stats
from landfall.settings import Settings
from landfall.sources.labels import get_label_table, parse_labels
from landfall.sources.readers import read_source
from landfall.sources.schemas import LABEL_LINES
from landfall.storage import files
from landfall.storage.scratch import held

Mode = Literal["create", "resume", "overwrite"]

# Tables in the light, rerunnable build: no surrogate keys and an unpartitioned calendar.
LIGHT_TABLES = (
    AIRPORT,
    COUNTRY,
    REGION,
    replace(
        DEMOGRAPHICS,
        columns={k: v for k, v in DEMOGRAPHICS.columns.items() if k != "id"},
    ),
    replace(CALENDAR, partition_by=()),
)


def load_table(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    *,
    overwrite: bool = False,
    strict: bool = False,
    from_files: bool = False,
) -> KeyCheck:
    """Validate the key of ``rows`` and write them to ``table``.

    The rows are materialised once in the shared directory, and the check reads only the key column.
    Set ``from_files`` to skip that copy for rows read directly from immutable files.
    A failed check is logged and recorded in the journal; it blocks the write only if ``strict``.
    Raises ``FileExistsError`` if the table exists and ``overwrite`` is not set.
    """
    target = lake.table(table)
    if not overwrite and target.exists():
        raise FileExistsError(f"{target.path} exists already")
    with nullcontext(rows) if from_files else held(rows) as staged_df:
        check = check_key(staged_df, table.name, table.key, strict=strict)
        lake.record(table, STARTED)
        target.write(staged_df, "overwrite" if overwrite else "error")
    lake.record(table, COMPLETE, **asdict(check))
    return check


def derive(
    lake: Lake, table: Table, settings: Settings, *, strict: bool = False
) -> DataFrame:
    """Derive a table's rows from its source. Malformed lines are quarantined unless ``strict``."""
    quarantine_dir = None if strict else lake.rejected_lines_folder(table)
    return table.derive(
        lake.spark, lambda source: settings.read(lake.spark, source, quarantine_dir)
    )


def load_table_from_source(
    lake: Lake, table: Table, settings: Settings, *, strict: bool = False
) -> DataFrame:
    """Load a new table from its configured source, then read it back."""
    load_table(lake, table, derive(lake, table, settings, strict=strict), strict=strict)
    return lake.read(table)


def load_arrivals_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the arrivals fact table in the lake at ``output`` from the extracts in ``data_dir``."""
    lake = Lake.at(spark, output)
    return load_table_from_source(
        lake, ARRIVALS, Settings.for_raw_folder(data_dir, lake.root)
    )


def run_build(
    spark: SparkSession,
    settings: Settings,
    *,
    mode: Mode = "create",
    strict: bool = False,
    tables: Sequence[Table] = TABLES,
) -> dict[str, str]:
    """Build the tables in parallel and return the action taken for each, ``built`` or ``kept``.

    ``create`` fails fast if any table exists. ``resume`` skips tables marked complete in the
    journal and rebuilds those marked started. ``overwrite`` replaces all tables.
    """
    lake = Lake(spark, settings.output)
    statuses = {
        table.name: lake.status(table) if mode == "resume" else None for table in tables
    }
    if mode != "overwrite":
        for table in tables:
            if statuses[table.name] is None and lake.table(table).exists():
                raise FileExistsError(f"{lake.path(table.name)} exists already")

    def build_table(table: Table) -> tuple[str, str]:
        if statuses[table.name] == COMPLETE and lake.table(table).exists():
            return table.name, "kept"
        df = derive(lake, table, settings, strict=strict)
        load_table(lake, table, df, overwrite=mode != "create", strict=strict)
        return table.name, "built"

    actions = dict(run_in_parallel(spark, build_table, tables))
    if settings.labels:
        labels = parse_labels(read_source(spark, LABEL_LINES, settings.labels))
        save_mode = "ignore" if mode == "create" else "overwrite"
        get_label_table(spark, lake.root).write(labels, save_mode)
    return actions


def describe_table(lake: Lake, table: Table) -> DataFrame:
    """Return one row with a stored table's row count, partition count and key check results."""
    df = lake.read(table)
    n_partitions = lit(0).cast("bigint")
    if table.partition_by:
        n_partitions = (
            df.select(*table.partition_by).distinct().agg(count("*")).scalar()
        )
    return compute_key_stats(df, table.name, table.key).select(
        "table_name",
        "key_column",
        "n_rows",
        n_partitions.alias("n_partitions"),
        (col("n_null") == 0).alias("key_filled"),
        (col("n_repeated") == 0).alias("key_unique"),
    )


def count_table_rows(name: str, rows: DataFrame) -> DataFrame:
    """Return one row with the table name and row count."""
    return rows.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))


def build_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate the six tables under ``output`` from raw data, and return a summary."""
    lake = Lake.at(spark, output)
    run_build(spark, Settings.for_raw_folder(data_dir, lake.root))
    return union_all(
        run_in_parallel(spark, lambda table: describe_table(lake, table), TABLES)
    )


def resume_build(spark: SparkSession, settings: Settings) -> DataFrame:
    """Resume an interrupted build and return the action taken and current row count per table."""
    lake = Lake(spark, settings.output)
    actions = run_build(spark, settings, mode="resume")
    return union_all(
        count_table_rows(table.name, lake.read(table)).select(
            "table_name", lit(actions[table.name]).alias("action"), "n_rows"
        )
        for table in TABLES
    )


def get_light_lake(spark: SparkSession, settings: Settings) -> Lake:
    """Return the light build's lake, in a subdirectory so that it cannot overwrite a full build."""
    return Lake(spark, files.join(settings.output, "light"))


def run_light_build(spark: SparkSession, settings: Settings) -> KeyCheck:
    """Overwrite the dimensions and demographics, and validate the arrivals without writing them."""
    lake = get_light_lake(spark, settings)

    def build_table(table: Table) -> KeyCheck | None:
        df = derive(lake, table, settings)
        if table is ARRIVALS:
            return check_key(df, table.name, table.key)
        lake.table(table).write(df, "overwrite")
        return None

    return run_in_parallel(spark, build_table, (ARRIVALS, *LIGHT_TABLES))[0]


def describe_light_build(lake: Lake, check: KeyCheck) -> DataFrame:
    """Return row and column counts for each stored table, plus the arrivals ``check`` result."""

    def summarize_table(table: Table) -> DataFrame:
        stored = lake.table(table)
        df = stored.read()
        # An empty partitioned table has no files to infer the schema from.
        n_columns = len(
            (lake.spark.read.parquet(stored.path) if df.inputFiles() else df).columns
        )
        return count_table_rows(table.name, df).selectExpr(
            "table_name",
            "true AS stored",
            "n_rows",
            f"{n_columns} AS n_columns",
            "null AS key_ok",
        )

    arrivals_summary = lake.spark.sql(
        "SELECT ? AS table_name, false AS stored, bigint(?) AS n_rows, ? AS n_columns, ? AS key_ok",
        args=[ARRIVALS.name, check.n_rows, len(ARRIVALS.columns), check.key_ok],
    )
    return union_all(
        [*run_in_parallel(lake.spark, summarize_table, LIGHT_TABLES), arrivals_summary]
    )


def ensure_lake_with_table(
    spark: SparkSession, data_dir: str, table: Table, output: str | None = None
) -> Lake:
    """Return the lake at ``output``, or a new one, loading ``table`` from raw data if missing."""
    lake = Lake.at(spark, output)
    run_build(
        spark,
        Settings.for_raw_folder(data_dir, lake.root),
        mode="resume",
        tables=[table],
    )
    return lake
