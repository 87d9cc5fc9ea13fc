"""Data profiling of raw inputs, before any cleaning."""

import logging
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.functions.dates import month_start
from landfall.functions.numbers import safe_divide, total
from landfall.functions.rows import is_missing
from landfall.functions.sketches import estimate_distinct_count, build_distinct_sketch
from landfall.model.arrivals import get_column_conversions, convert_raw_arrivals
from landfall.model.tables import ARRIVALS
from landfall.operators.joins import join_null_safe, union_all
from landfall.operators.repeats import TASK_COLUMN, distinct_rows, group_in_small_tasks
from landfall.quality.keys import QualityError
from landfall.sources.extracts import EXTRACT_KEY, extract_key_columns, land_extracts
from landfall.sources.readers import read_raw
from landfall.sources.schemas import AIRPORTS_RAW, ARRIVALS_RAW, DEMOGRAPHICS_RAW
from landfall.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def count_copies(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in ``copies``. NaN equals NaN but not null."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Count missing values per column, plus total and duplicate rows, in a single scan."""
    missing_counts = (
        total("copies", is_missing(field)).alias(field.name) for field in rows.schema
    )
    totals = group_in_small_tasks(rows, count_copies).agg(
        total("copies").alias("n_rows"),
        (total("copies") - count("*")).alias("n_repeated_rows"),
        *missing_counts,
    )
    unpivoted_df = totals.unpivot(
        ["n_rows", "n_repeated_rows"], rows.columns, "column_name", "n_missing"
    )
    return unpivoted_df.select("column_name", "n_rows", "n_missing", "n_repeated_rows")


def explore_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and duplicates in the raw airport, city and arrival data."""
    sources = (AIRPORTS_RAW, DEMOGRAPHICS_RAW, ARRIVALS_RAW)
    profiles = {
        source.name: profile_columns(read_raw(spark, data_dir, source))
        for source in sources
    }
    return union_all(
        profile.select(lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each column.

    Each task reduces its rows to one small sketch per column, and only the sketches are shuffled.
    """
    hashes = rows.select(
        *(when(~is_missing(f), xxhash64(f.name)).alias(f.name) for f in rows.schema)
    )
    column_stats = (
        struct(
            count(name).alias("n_filled"), build_distinct_sketch(name).alias("sketch")
        ).alias(name)
        for name in rows.columns
    )
    unpivoted_df = hashes.agg(*column_stats).unpivot(
        [], rows.columns, "column_name", "of"
    )
    approx_distinct = estimate_distinct_count("of.sketch").alias("approx_distinct")
    return unpivoted_df.select("column_name", "of.n_filled", approx_distinct)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the raw arrival records."""
    return estimate_cardinalities(read_raw(spark, data_dir, ARRIVALS_RAW))


def compare_missing_rates(
    rows: DataFrame, group_columns: Sequence[str], tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Compare each group's missing rate with that of all other groups, per non-grouping column."""
    fields = [field for field in rows.schema if field.name not in group_columns]
    column_window = Window.partitionBy("column_name")
    counts = (
        rows.groupBy(*group_columns)
        .agg(
            count("*").alias("n"),
            *(count_if(is_missing(f)).alias(f.name) for f in fields),
        )
        .unpivot(
            [*group_columns, "n"],
            [field.name for field in fields],
            "column_name",
            "n_missing",
        )
        .withColumns(
            {
                f"other_{c}": F.sum(c).over(column_window) - col(c)
                for c in ("n", "n_missing")
            }
        )
    )
    # Cross-multiply the counts so rounding error can't flag a difference equal to the tolerance.
    n_missing, n, other_n_missing, other_n = (
        col(name).cast("decimal(18)")
        for name in ("n_missing", "n", "other_n_missing", "other_n")
    )
    scaled_diff = F.abs(n_missing * other_n - other_n_missing * n)
    return counts.select(
        *group_columns,
        "column_name",
        "n_missing",
        safe_divide("n_missing", "n").alias("missing_share"),
        safe_divide("other_n_missing", "other_n").alias("other_share"),
        (scaled_diff * tolerance.denominator > n * other_n * tolerance.numerator).alias(
            "drifted"
        ),
    )


def missing_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose missing rate in one extract deviates from that of the other extracts."""
    raw_df = read_raw(spark, data_dir, ARRIVALS_RAW)
    return compare_missing_rates(raw_df.withColumns(extract_key_columns()), EXTRACT_KEY)


class ExtractValidationResult(NamedTuple):
    """One validation result per extract, and the raw rows of the accepted extracts."""

    verdicts: DataFrame
    accepted_rows: DataFrame


def validate_extracts(
    raw_df: DataFrame, *, strict: bool = False
) -> ExtractValidationResult:
    """Reject extracts that contain exact duplicate rows, logging an error for each.

    If ``strict``, also raise on any rejection once all extracts have been validated.
    """
    results = materialize(
        group_in_small_tasks(raw_df, count_copies)
        .withColumns(extract_key_columns())
        .groupBy(*EXTRACT_KEY)
        .agg(
            total("copies").alias("n_rows"),
            (total("copies") - count("*")).alias("n_repeated_rows"),
        )
        .withColumn("accepted", col("n_repeated_rows") == 0)
    )
    errors = [
        f"Extract {row.file_year}-{row.file_month} rejected: {row.n_repeated_rows} repeated rows"
        for row in results.filter("NOT accepted").collect()
    ]
    for error in errors:
        log.error(error)
    if strict and errors:
        raise QualityError("; ".join(errors))
    keyed_df = raw_df.withColumns(extract_key_columns())
    accepted_df = join_null_safe(
        keyed_df, results.filter("accepted"), EXTRACT_KEY, "left_semi"
    )
    return ExtractValidationResult(results, accepted_df.select(*raw_df.columns))


def reject_duplicate_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate every extract and write only those without duplicate rows to ``output``."""
    validation = validate_extracts(
        read_raw(spark, data_dir, ARRIVALS_RAW), strict=strict
    )
    land_extracts(
        validation.accepted_rows, output or new_scratch_path(spark, "landing")
    )
    return validation.verdicts


def reconcile_row_counts(raw_df: DataFrame) -> DataFrame:
    """Reconcile the counts of raw rows, distinct rows, loaded rows and ids per arrival month.

    Raw rows are partitioned by their converted values, so one full-row shuffle covers both levels
    of deduplication. Ids are counted from a separate two-column scan, where a hot key's rows are
    plain duplicates.
    """

    def count_per_loaded_row(rows: DataFrame) -> DataFrame:
        return (
            convert_raw_arrivals(count_copies(rows), TASK_COLUMN, "copies")
            .groupBy(TASK_COLUMN, *ARRIVALS.schema.names)
            .agg(F.sum("copies").alias("n_raw"), count("*").alias("n_distinct"))
        )

    month = month_start("arrival_date").alias("month_start")
    loaded_df = group_in_small_tasks(
        raw_df, count_per_loaded_row, [*get_column_conversions().values()]
    )
    distinct_ids = distinct_rows(
        convert_raw_arrivals(raw_df)
        .select(month, "immi_id")
        .filter(isnotnull("immi_id"))
    )
    monthly_counts = (
        loaded_df.select(month, "n_raw", "n_distinct", lit(1).alias("n_loaded"))
        .unionByName(
            distinct_ids.select("month_start", lit(1).alias("n_ids")),
            allowMissingColumns=True,
        )
        .groupBy("month_start")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_raw", "n_distinct", "n_loaded", "n_ids")
            )
        )
    )
    return monthly_counts.selectExpr(
        "month_start",
        "n_raw",
        "n_raw - n_distinct AS n_exact_repeats",
        "n_distinct - n_loaded AS n_merged",
        "n_loaded",
        "n_ids",
    )


def reconcile_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts between the raw extracts and the arrivals table."""
    return reconcile_row_counts(read_raw(spark, data_dir, ARRIVALS_RAW))
