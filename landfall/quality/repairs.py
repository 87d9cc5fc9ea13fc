"""Diagnose and repair records that fail data quality checks."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    isnull,
    when,
)

from landfall.model.arrivals import convert_raw_arrivals, filed_date, has_departed
from landfall.model.calendar import in_calendar
from landfall.model.demographics import CITY_METRICS, CITY_KEY
from landfall.model.star import Star
from landfall.model.tables import ARRIVALS
from landfall.operators.groups import max_row_per_key
from landfall.operators.joins import prefilter_by_key_hash
from landfall.quality.keys import QualityError, check_key
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW
from landfall.storage import files
from landfall.storage.scratch import materialize, new_scratch_path
from landfall.storage.table import StoredTable


def find_duplicate_ids(arrivals: DataFrame) -> DataFrame:
    """Return each duplicated non-null ``immi_id`` with its row count as ``n_versions``."""
    return (
        arrivals.dropna(subset="immi_id")
        .groupBy("immi_id")
        .agg(count("*").alias("n_versions"))
        .filter(col("n_versions") > 1)
    )


def find_conflicting_columns(arrivals: DataFrame) -> DataFrame:
    """List the columns with conflicting values for each id that has multiple distinct rows.

    Duplicate ids are found first, so only that small subset needs a full-row comparison.
    Conflicts are detected with min, max and count, which keeps memory per id constant regardless
    of the number of versions.
    """
    columns = sorted(set(arrivals.columns) - {"immi_id"})
    differing_columns = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in columns)
    )
    return (
        prefilter_by_key_hash(
            arrivals, materialize(find_duplicate_ids(arrivals)), ["immi_id"]
        )
        .dropna(subset="immi_id")
        .distinct()
        .groupBy("immi_id")
        .agg(
            count("*").alias("n_versions"), differing_columns.alias("differing_columns")
        )
        .filter(col("n_versions") > 1)
    )


def conflicting_arrival_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival ids with conflicting versions and the columns that differ."""
    return find_conflicting_columns(Star(spark, data_dir).arrivals_with_copies)


def get_latest_filed_records(raw_arrivals: DataFrame) -> DataFrame:
    """Return the latest filed row per id, breaking ties by latest departure, then greatest row."""
    records = convert_raw_arrivals(raw_arrivals, filed_date())
    return max_row_per_key(
        records.dropna(subset="immi_id"), "immi_id", ["filed_date", "departure_date"]
    )


def latest_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw arrivals by id, keeping the most recently filed version."""
    return get_latest_filed_records(read_raw(spark, data_dir, ARRIVALS_RAW))


class QuarantineSplit(NamedTuple):
    """Clean and quarantined arrivals. Each input row is in exactly one of the two tables."""

    clean: DataFrame
    quarantine: DataFrame


def with_rejection_reason(arrivals: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first failed check, or null for valid rows."""
    departs_before_arrival = has_departed() & (
        col("departure_date") < col("arrival_date")
    )
    reason = (
        when(isnull("immi_id"), "null_id")
        .when(isnotnull("n_versions"), "repeated_id")
        .when(isnull("arrival_date") | ~in_calendar("arrival_date"), "bad_arrival_date")
        .when(departs_before_arrival, "departs_before_arrival")
    )
    with_version_counts = arrivals.join(
        materialize(find_duplicate_ids(arrivals)), "immi_id", "left"
    )
    return with_version_counts.select(*arrivals.columns, reason.alias("reason"))


def triage(arrivals: DataFrame, output: str) -> QuarantineSplit:
    """Write clean and quarantine tables under ``output`` and validate the clean table's key.

    A single partitioned write produces both tables, so the join runs only once and both are
    committed together.
    """
    destination = when(isnull("reason"), "clean").otherwise("quarantine")
    with_reasons = with_rejection_reason(arrivals)
    files.parquet_writer(with_reasons.withColumn("table", destination), ["table"]).save(
        output
    )

    def read_partition(name: str, template_df: DataFrame) -> DataFrame:
        partition_path = files.join(output, f"table={name}")
        return StoredTable(
            template_df.sparkSession, partition_path, template_df.schema
        ).read_or_empty()

    tables = QuarantineSplit(
        read_partition("clean", arrivals), read_partition("quarantine", with_reasons)
    )
    if not check_key(tables.clean, "arrivals_clean", "immi_id").key_ok:
        raise QualityError(
            f"The clean table under {output} still has null or repeated ids"
        )
    return tables


def quarantine_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split arrivals into clean and quarantine tables and return the rejected rows with reasons."""
    with Star(spark, data_dir).reused(ARRIVALS) as arrivals:
        return triage(arrivals, output or new_scratch_path(spark, "triage")).quarantine


def find_inconsistent_cities(demographics: DataFrame) -> DataFrame:
    """Find cities with duplicate races, conflicting metrics or inconsistent population totals."""
    total_population = col("total_population")
    male_female_total = col("male_population").cast("bigint") + col("female_population")
    return (
        demographics.groupBy(*CITY_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("race").alias("n_races"),
            greatest(*map(_has_multiple_values, CITY_METRICS)).alias("figures_differ"),
            bool_or(male_female_total != total_population).alias("sexes_mismatch"),
            bool_or(col("race_population") > total_population).alias(
                "race_exceeds_total"
            ),
        )
        .filter(
            "figures_differ OR sexes_mismatch OR race_exceeds_total OR n_rows > n_races"
        )
    )


def check_city_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cities with inconsistent demographic rows."""
    return find_inconsistent_cities(Star(spark, data_dir).demographics)


def _has_multiple_values(column: str) -> Column:
    """Check whether ``column`` has multiple distinct values in a group, counting null as one."""
    return expr(
        f"NOT min(`{column}`) <=> max(`{column}`) OR count(`{column}`) NOT IN (0, count(*))"
    )
