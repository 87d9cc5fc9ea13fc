"""Reports on visitor demographics and repeat visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    grouping_id,
    hll_union_agg,
    isnull,
    lag,
    least,
    lit,
    when,
)

from landfall.functions.dates import month_start
from landfall.functions.numbers import floor_to_integer
from landfall.functions.sketches import estimate_distinct_count, build_distinct_sketch
from landfall.functions.text import empty_to_null
from landfall.model.arrivals import MAX_AGE, convert_raw_arrivals
from landfall.model.star import Star
from landfall.operators.graph import connected_components
from landfall.operators.groups import share_of_group_total
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW
from landfall.storage.scratch import materialize


def admission_number() -> Column:
    """Parse the raw admission number, which re-entries share; null if it is unknown or zero."""
    return when(col("admnum") >= 1, floor_to_integer("admnum", "bigint")).alias(
        "admission_no"
    )


def count_by_age_and_gender(arrivals: DataFrame) -> DataFrame:
    """Count arrivals by gender per state, purpose and ten-year age band (null for invalid ages)."""
    age, gender = col("age"), col("gender")
    age_band = when(age.between(0, MAX_AGE), age - age % 10)
    return (
        arrivals.groupBy("arrival_state", "travel_purpose", age_band.alias("age_band"))
        .agg(
            count_if(gender == "M").alias("n_male"),
            count_if(gender == "F").alias("n_female"),
            count_if(gender.isNull() | ~gender.isin("M", "F")).alias("n_other"),
            count("*").alias("n_arrivals"),
        )
        .withColumn(
            "share",
            share_of_group_total("n_arrivals", "arrival_state", "travel_purpose"),
        )
        .drop("n_arrivals")
    )


def visitor_age_gender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state's arrivals by travel purpose, age band and gender."""
    return count_by_age_and_gender(Star(spark, data_dir).arrivals)


def compute_entry_gaps(raw_df: DataFrame) -> DataFrame:
    """Compute the date range and gaps between entries for admissions with multiple entry dates.

    Rows are deduplicated first, so each admission's window partition holds at most one row per
    date.
    """
    entry_date = col("arrival_date")
    entries = (
        convert_raw_arrivals(raw_df, admission_number())
        .select("admission_no", entry_date)
        .dropna()
        .distinct()
    )
    admission_window = Window.partitionBy("admission_no").orderBy(entry_date)
    return (
        entries.withColumn(
            "gap", datediff(entry_date, lag(entry_date).over(admission_window))
        )
        .groupBy("admission_no")
        .agg(
            count("*").cast("int").alias("n_entries"),
            F.min(entry_date).alias("first_entry"),
            F.max(entry_date).alias("last_entry"),
            F.min("gap").alias("min_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter(col("n_entries") > 1)
    )


def repeat_entry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admissions used for multiple entries and the gaps between those entries."""
    return compute_entry_gaps(read_raw(spark, data_dir, ARRIVALS_RAW))


def estimate_distinct_admissions(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct admissions per port and month.

    Totals merge HyperLogLog sketches to avoid double counting.
    """
    admissions = convert_raw_arrivals(raw_df, admission_number()).select(
        "entry_port", month_start("arrival_date").alias("month_start"), "admission_no"
    )
    grouping_levels = array(*map(lit, ("port_month", "port", "month", "all")))
    cube = (
        admissions.dropna()
        .groupBy("entry_port", "month_start")
        .agg(
            count("*").alias("n_rows"),
            build_distinct_sketch("admission_no").alias("sketch"),
        )
        .cube("entry_port", "month_start")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    estimate = estimate_distinct_count("sketch").alias("approx_admissions")
    return cube.select("level", "entry_port", "month_start", "n_rows", estimate)


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admissions per port and month, with subtotals and a grand total."""
    return estimate_distinct_admissions(read_raw(spark, data_dir, ARRIVALS_RAW))


def resolve_traveller_ids(raw_df: DataFrame) -> DataFrame:
    """Assign each record a traveller id: the minimum record id in its connected component.

    Graph nodes are identifiers (admission and personal numbers), not records. A record only links
    its own identifiers, so one with a single identifier adds no edge, however many other records
    share it. Each record is then joined to the component of its smallest identifier.
    """
    personal_key = concat(lit("1:"), empty_to_null("insnum")).alias("personal")
    admission_key = concat(lit("2:"), admission_number().cast("string")).alias(
        "admission"
    )
    arrivals = convert_raw_arrivals(raw_df, personal_key, admission_key).dropna(
        subset="immi_id"
    )
    key_cols = ("personal", "admission")
    min_key = F.min(least(*key_cols))
    max_key = F.max(greatest(*key_cols))
    records = materialize(
        arrivals.groupBy("immi_id").agg(
            min_key.alias("node"), (min_key < max_key).alias("ties_several")
        )
    )
    edges = (
        arrivals.select("immi_id", *key_cols)
        .join(records.filter("ties_several"), "immi_id")
        .select(col("node").alias("a"), explode(array(*key_cols)).alias("b"))
        .filter(col("a") != col("b"))
    )
    # Records without an identifier bypass the joins to avoid skew on the null join key.
    keyed_df = records.dropna(subset="node")
    null_key_df = records.filter(isnull("node"))
    record_components = keyed_df.join(
        connected_components(edges.distinct()), "node", "left"
    ).select("immi_id", coalesce("component", "node").alias("component"))
    repeat_travellers = materialize(
        record_components.groupBy("component")
        .agg(F.min("immi_id").alias("traveller_id"), count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )
    linked_df = record_components.join(repeat_travellers, "component", "left")
    return linked_df.unionByName(
        null_key_df.select("immi_id"), allowMissingColumns=True
    ).select(
        "immi_id",
        coalesce("traveller_id", "immi_id").alias("traveller_id"),
        coalesce("n_records", lit(1)).alias("n_records"),
    )


def link_repeat_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link arrival records by traveller, to count unique visitors rather than visits."""
    return resolve_traveller_ids(read_raw(spark, data_dir, ARRIVALS_RAW))
