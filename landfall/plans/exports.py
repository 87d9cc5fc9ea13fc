"""Export tables as sorted files, as delimited staging files, or directly to a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.model.star import Star
from landfall.model.tables import AIRPORT, COUNTRY, REGION, TABLES, Table
from landfall.operators.joins import union_all
from landfall.parallel import run_in_parallel
from landfall.quality.keys import QualityError
from landfall.storage import export, files
from landfall.storage.scratch import new_scratch_path, is_local_mode
from landfall.storage.warehouse import Warehouse

# (table, sort column, tie-breaker key) for each sorted export.
LISTINGS = (
    (AIRPORT, "region", "airport_id"),
    (COUNTRY, "country_name", "country_code"),
    (REGION, "state_name", "country_state"),
)

WAREHOUSE_SETTING = "spark.landfall.warehouse"


def export_sorted_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sorted airport, country and region tables; return each row's position."""
    star = Star(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "listings")

    def export_dimension(export_spec: tuple[Table, str, str]) -> DataFrame:
        table, sort_column, key = export_spec
        path = files.join(output_dir, table.name)
        export.write_sorted(star.rows(table), path, [sort_column, key])
        return export.read_with_row_numbers(spark, path, table.schema).select(
            lit(table.name).alias("table_name"),
            "position",
            col(sort_column).alias("sort_value"),
            col(key).alias("key_value"),
        )

    return union_all(run_in_parallel(spark, export_dimension, LISTINGS))


def stage_table(name: str, rows: DataFrame, staging_dir: str) -> str:
    """Export a table as delimited files, read them back to verify, and return the manifest path.

    Warehouse loaders wait for the manifest, so it is written only if the files match the table.
    """
    spark = rows.sparkSession
    path = files.join(staging_dir, name)
    export.write_delimited(rows, path)
    staged_df = export.read_delimited(spark, path, rows.schema)
    expected, actual = run_in_parallel(spark, export.measure, (rows, staged_df))
    if actual != expected:
        raise QualityError(
            f"The export of {name} differs from the table: {actual}, not {expected}"
        )
    manifest = {
        "table_name": name,
        **actual._asdict(),
        "columns": [{"name": column, "type": dtype} for column, dtype in rows.dtypes],
        "files": sorted(staged_df.inputFiles()),
    }
    manifest_path = f"{path}.manifest.json"
    files.write_record(spark, manifest_path, manifest)
    return manifest_path


def stage_warehouse_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the six tables as verified delimited files with manifests, under ``output``."""
    star = Star(spark, data_dir)
    staging_dir = output or new_scratch_path(spark, "staging")

    def stage(table: Table) -> str:
        with star.reused(table) as rows:
            return stage_table(table.name, rows, staging_dir)

    stats_schema = (
        "table_name string, n_rows bigint, n_null_cells bigint, n_text_chars bigint"
    )
    return spark.read.schema(stats_schema).json(run_in_parallel(spark, stage, TABLES))


def get_configured_warehouse(spark: SparkSession) -> Warehouse:
    """Return the warehouse configured by ``spark.landfall.warehouse.url``.

    ``.user`` and ``.password`` are optional, and ``.maxTextBytes`` sets the text column width.

    In local mode the URL defaults to an embedded Derby database. That database is visible only to
    its own process, so it cannot be used on a cluster.
    """
    config_keys = ("url", "user", "password")
    config = {
        key: spark.conf.get(f"{WAREHOUSE_SETTING}.{key}", None) for key in config_keys
    }
    max_text_bytes = int(
        spark.conf.get(
            f"{WAREHOUSE_SETTING}.maxTextBytes", str(Warehouse.max_text_bytes)
        )
    )
    if url := config.pop("url"):
        credentials = {key: value for key, value in config.items() if value}
        return Warehouse(spark, url, credentials, max_text_bytes=max_text_bytes)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {WAREHOUSE_SETTING}.url to a database that executors can reach"
        )
    database_dir = new_scratch_path(spark, "warehouse").removeprefix("file:")
    return Warehouse(
        spark, f"jdbc:derby:{database_dir};create=true", max_text_bytes=max_text_bytes
    )


def publish_to_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the six tables into a SQL warehouse; return the row count it reports for each."""
    star = Star(spark, data_dir)
    target = warehouse or get_configured_warehouse(spark)

    def publish(table: Table) -> DataFrame:
        with star.reused(table) as rows:
            n_rows = target.publish(table.name, rows)
        return spark.sql(
            "SELECT ? AS table_name, bigint(?) AS n_rows", args=[table.name, n_rows]
        )

    return union_all(map(publish, TABLES))
