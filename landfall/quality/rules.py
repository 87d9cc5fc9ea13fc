"""Cross-field validation and late-arriving data checks for raw records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, year

from landfall.functions.dates import month_start
from landfall.functions.numbers import safe_divide
from landfall.model.arrivals import (
    MAX_AGE,
    admitted_until,
    convert_raw_arrivals,
    filed_date,
    has_departed,
)
from landfall.model.codes import AIR
from landfall.sources.extracts import EXTRACT_KEY, extract_key_columns
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW

# Value of ``matflag`` when a departure has been matched to its arrival.
MATCHED = "M"


def build_record_rules() -> dict[str, Column]:
    """Return validation predicates by name: true if a record passes, null if not applicable."""
    arrival_date = col("arrival_date")
    years_since_birth = year(arrival_date).cast("bigint") - col("birth_year")
    return {
        "age_is_possible": col("age").between(0, MAX_AGE),
        "age_fits_birth_year": (years_since_birth - col("age")).isin(0, 1),
        "departs_after_arrival": when(
            has_departed(), col("departure_date") >= arrival_date
        ),
        "filed_after_arrival": col("filed_date") >= arrival_date,
        "deadline_after_arrival": col("admitted_until") >= arrival_date,
        "match_flag_fits_departure": col("matflag").eqNullSafe(MATCHED)
        == has_departed(),
        "flight_has_airline": when(col("transportation") == AIR, isnotnull("airline")),
    }


def audit_rules(
    rows: DataFrame, group_columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Count checked rows and violations per group and rule in a single pass."""
    rule_counts = (
        expr(
            f"(count(`{name}`) AS n_checked, count_if(NOT `{name}`) AS n_broken)"
        ).alias(name)
        for name in rules
    )
    return (
        rows.withColumns(dict(rules))
        .groupBy(*group_columns)
        .agg(*rule_counts)
        .unpivot(list(group_columns), list(rules), "rule", "tally")
        .select(*group_columns, "rule", "tally.*")
        .withColumn("broken_share", safe_divide("n_broken", "n_checked"))
    )


def check_record_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with inconsistent ages, dates or flags per extract and rule."""
    raw_arrivals = read_raw(spark, data_dir, ARRIVALS_RAW).withColumns(
        extract_key_columns()
    )
    records = convert_raw_arrivals(
        raw_arrivals, *EXTRACT_KEY, "matflag", filed_date(), admitted_until()
    )
    return audit_rules(records, EXTRACT_KEY, build_record_rules())


def compute_delivery_lags(raw_arrivals: DataFrame) -> DataFrame:
    """Count raw rows by arrival month and the lag in months between arrival and extract.

    ``share_so_far`` is the cumulative share of the month's rows delivered within that lag. Rows
    without an arrival date or an extract key are excluded.
    """
    months_late = expr(
        "12 * (bigint(file_year) - year(arrival_date)) + file_month - month(arrival_date)"
    )
    lags = (
        convert_raw_arrivals(
            raw_arrivals.withColumns(extract_key_columns()), *EXTRACT_KEY
        )
        .groupBy(
            month_start("arrival_date").alias("month_start"),
            months_late.alias("months_late"),
        )
        .agg(count("*").alias("n_rows"))
        .dropna()
    )
    month_window = Window.partitionBy("month_start")
    n_rows = F.sum("n_rows")
    running_total = n_rows.over(month_window.orderBy("months_late"))
    return lags.withColumn("share_so_far", running_total / n_rows.over(month_window))


def late_records_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many monthly extracts it takes for each month's arrivals to be complete."""
    return compute_delivery_lags(read_raw(spark, data_dir, ARRIVALS_RAW))
