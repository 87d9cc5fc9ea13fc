"""Arrival reports by country of residence."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    desc,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from landfall.functions.dates import month_start
from landfall.functions.numbers import safe_divide, total, floor_to_integer
from landfall.functions.text import normalize_place_name
from landfall.model.arrivals import convert_raw_arrivals, count_arrivals
from landfall.model.calendar import in_calendar
from landfall.model.codes import entries, with_label, with_pooled_state
from landfall.model.star import Star
from landfall.operators.groups import share_of_group_total, top_n_per_group
from landfall.operators.repeats import distinct_rows
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW

ROUTE_COLUMNS = ("residency", "entry_port", "arrival_state")
MIN_ROUTE_SHARE = Fraction(1, 500)


def rank_residences(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank countries of residence by descending arrivals, with share and cumulative share.

    The unpartitioned window processes only one row per country code, regardless of input size.
    """
    counts = count_arrivals(arrivals.dropna(subset="residency"), "residency")
    rank_window = Window.orderBy(desc("n_arrivals"), "residency")
    running_total, n_total = (
        F.sum("n_arrivals").over(
            rank_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return with_label(counts, labels, "residency", "residence_name").select(
        "residency",
        "residence_name",
        "n_arrivals",
        (col("n_arrivals") / n_total).alias("share"),
        row_number().over(rank_window).alias("rank"),
        (running_total / n_total).alias("cumulative_share"),
    )


def top_residence_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries of residence ranked by arrival count."""
    star = Star(spark, data_dir)
    return rank_residences(star.arrivals, star.labels)


def map_residences_to_iso_codes(
    arrivals: DataFrame, labels: DataFrame, country: DataFrame
) -> DataFrame:
    """Map valid residence codes to ISO codes by country name, with match and arrival counts."""
    iso_codes_by_name = country.groupBy(
        normalize_place_name("country_name").alias("name")
    ).agg(
        F.min("country_code").alias("country_code"),
        count_distinct("country_code").cast("int").alias("n_codes"),
    )
    counts = count_arrivals(arrivals, "residency")
    return (
        entries(labels, "country")
        .filter(col("status") == "valid")
        .join(iso_codes_by_name, normalize_place_name("label") == col("name"), "left")
        .join(counts, col("code") == col("residency").cast("string"), "left")
        .select("code", "label", "country_code", "n_codes", "n_arrivals")
        .fillna(0)
    )


def match_residence_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match residence codes to the country dimension by name and count arrivals per code."""
    star = Star(spark, data_dir)
    return map_residences_to_iso_codes(star.arrivals, star.labels, star.country)


def get_top_origins_by_state(
    arrivals: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` countries per state, with their share of the state's arrivals."""
    counts = count_arrivals(
        arrivals.dropna(subset="residency"), "arrival_state", "residency"
    )
    origin_shares = (
        with_pooled_state(counts, labels, "state_code")
        .groupBy("state_code", "residency")
        .agg(F.sum("n_arrivals").alias("n_arrivals"))
        .withColumn("share", share_of_group_total("n_arrivals", "state_code"))
    )
    top_origins = top_n_per_group(
        origin_shares, ["state_code"], [desc("n_arrivals"), "residency"], limit
    )
    labelled = with_label(top_origins, labels, "residency", "residence_name")
    return labelled.select(
        "state_code", "rank", "residency", "residence_name", "n_arrivals", "share"
    )


def top_origins_by_state(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Report top countries of residence per destination state, grouping invalid states together."""
    star = Star(spark, data_dir)
    return get_top_origins_by_state(star.arrivals, star.labels, limit)


def compute_monthly_growth(arrivals: DataFrame) -> DataFrame:
    """Compute each country's monthly arrivals, share of the month and month-over-month growth."""
    valid_arrivals = arrivals.filter(
        isnotnull("residency") & in_calendar("arrival_date")
    )
    monthly_counts = count_arrivals(
        valid_arrivals, "residency", month_start("arrival_date").alias("month_start")
    )
    residency_window = Window.partitionBy("residency").orderBy("month_start")
    has_previous_month = lag("month_start").over(residency_window) == add_months(
        "month_start", -1
    )
    return (
        monthly_counts.withColumn(
            "share", share_of_group_total("n_arrivals", "month_start")
        )
        .withColumn(
            "n_previous",
            when(
                has_previous_month, lag("n_arrivals").over(residency_window)
            ).otherwise(0),
        )
        .withColumn(
            "growth", safe_divide(col("n_arrivals") - col("n_previous"), "n_previous")
        )
    )


def origin_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month growth in arrivals for each country of residence."""
    return compute_monthly_growth(Star(spark, data_dir).arrivals)


def count_foreign_residents(raw_arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count non-citizen arrivals per country of residence and find their most common citizenship.

    Uses raw rows because the arrivals table drops citizenship. Rows are deduplicated on the
    table's columns plus citizenship, and those with a null residency or citizenship are excluded.
    """
    country_columns = ["residency", "citizenship"]
    records = convert_raw_arrivals(
        raw_arrivals, floor_to_integer("i94cit").alias("citizenship")
    ).dropna(subset=country_columns)
    is_non_citizen = col("citizenship") != col("residency")
    arrivals_desc_key = when(is_non_citizen, struct(-col("n_arrivals"), "citizenship"))
    return (
        count_arrivals(distinct_rows(records), *country_columns)
        .groupBy("residency")
        .agg(
            total("n_arrivals").alias("n_arrivals"),
            total("n_arrivals", is_non_citizen).alias("n_other_citizens"),
            min_by("citizenship", arrivals_desc_key).alias("citizenship"),
        )
        .transform(with_label, labels, "residency", "residence_name")
        .transform(
            with_label, labels, "citizenship", "top_citizenship_name", domain="country"
        )
        .select(
            "residency",
            "residence_name",
            "n_arrivals",
            "n_other_citizens",
            safe_divide("n_other_citizens", "n_arrivals").alias("other_share"),
            col("citizenship").alias("top_citizenship"),
            "top_citizenship_name",
        )
    )


def citizenship_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-citizen arrivals and their top citizenship for each country of residence."""
    return count_foreign_residents(
        read_raw(spark, data_dir, ARRIVALS_RAW), Star(spark, data_dir).labels
    )


def build_port_origin_cube(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count arrivals and distinct destination states by port and origin, with all subtotals.

    The cube runs on pre-aggregated route counts. ``level`` distinguishes subtotals from null keys.
    """
    levels = array(*map(lit, ("port_origin", "port", "origin", "all")))
    cube = (
        count_arrivals(arrivals, *ROUTE_COLUMNS)
        .cube("entry_port", "residency")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("n_arrivals").alias("n_arrivals"),
            count_distinct("arrival_state").alias("n_states"),
        )
        .transform(with_label, labels, "entry_port", "port_name")
        .transform(with_label, labels, "residency", "residence_name")
    )
    return cube.select(
        "level",
        "entry_port",
        "residency",
        "port_name",
        "residence_name",
        "n_arrivals",
        "n_states",
    )


def port_origin_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals by port and country of residence, with subtotals and names for drill-down."""
    star = Star(spark, data_dir)
    return build_port_origin_cube(star.arrivals, star.labels)


def find_frequent_routes(
    arrivals: DataFrame, min_share: Fraction = MIN_ROUTE_SHARE
) -> DataFrame:
    """Find routes with at least ``min_share`` of the arrivals that have no null route columns.

    Route cardinality is bounded by three code lists, so map-side aggregation costs no more than a
    sketch would, and ``approx_arrivals`` is exact.
    """
    routes = count_arrivals(arrivals.dropna(subset=list(ROUTE_COLUMNS)), *ROUTE_COLUMNS)
    n_arrivals = col("n_arrivals")
    n_total = col("n_total")
    return (
        routes.withColumn("n_total", routes.agg(F.sum(n_arrivals)).scalar())
        .filter(n_arrivals * min_share.denominator >= n_total * min_share.numerator)
        .withColumnRenamed("n_arrivals", "approx_arrivals")
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent (country of residence, entry port, destination state) routes."""
    return find_frequent_routes(Star(spark, data_dir).arrivals)
