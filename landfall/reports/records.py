"""Record-level arrival reports: preview, sampling, decoding and denormalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    datediff,
    lit,
    pmod,
    when,
)

from landfall.functions.rows import row_hash
from landfall.functions.text import MISSING_PLACEHOLDER
from landfall.model.arrivals import (
    admitted_until,
    convert_raw_arrivals,
    filed_date,
    has_departed,
)
from landfall.model.codes import OTHER_STATE, entries, purpose_name, with_label
from landfall.model.demographics import aggregate_by_state
from landfall.model.lake import Lake
from landfall.model.places import build_state_name_lookup
from landfall.model.star import Star
from landfall.operators.groups import build_top_n_prefilter
from landfall.sources.readers import read_raw
from landfall.sources.schemas import ARRIVALS_RAW
from landfall.storage.scratch import materialize


def preview_arrivals(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return a deterministic preview of the arrivals table, sorted by all columns, nulls last.

    Every id is compared, but each scan task buffers and shuffles only the top-N candidate rows.
    """
    star = Star(spark, data_dir)
    is_candidate = build_top_n_prefilter(star.arrivals_with_copies, "immi_id", limit)
    arrivals = star.arrivals.filter(is_candidate)
    return arrivals.orderBy(*map(asc_nulls_last, arrivals.columns)).limit(limit)


def sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each distinct row with probability ``fraction``.

    Sampling is based on a hash of the seed and the row, so unlike ``DataFrame.sample`` it is
    deterministic across task retries, compactions and cluster sizes.
    """
    return rows.filter(
        pmod(row_hash(rows.columns, seed), lit(2**53)) < fraction * 2**53
    )


def sample_arrivals(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of arrivals for exploration."""
    return sample_rows(Star(spark, data_dir).arrivals, fraction, seed)


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null strings in the raw arrivals with ``NA``, leaving numeric columns unchanged."""
    return read_raw(spark, data_dir, ARRIVALS_RAW).fillna(MISSING_PLACEHOLDER)


def true_dates(raw_df: DataFrame) -> DataFrame:
    """Parse the four dates of each raw record; placeholders and invalid values become null."""
    departure_date = when(has_departed(), col("departure_date"))
    return convert_raw_arrivals(raw_df, "dtadfile", "dtaddto").select(
        "immi_id",
        "arrival_date",
        departure_date.alias("departure_date"),
        filed_date(),
        admitted_until(),
        datediff(departure_date, "arrival_date").alias("stay_days"),
    )


def decode_arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all date fields of the raw arrivals and compute the length of stay."""
    return true_dates(read_raw(spark, data_dir, ARRIVALS_RAW))


def with_names(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Enrich arrivals with code labels. Unknown states fall back to the ``OTHER_STATE`` label."""
    fallback_label = (
        entries(labels, "state").filter(col("code") == OTHER_STATE).select("label")
    )
    return (
        arrivals.transform(with_label, labels, "residency", "residence_name")
        .transform(with_label, labels, "entry_port", "port_name")
        .transform(with_label, labels, "transportation", "mode_name")
        .transform(with_label, labels, "arrival_state", "state_name")
        .select(
            "immi_id",
            "residency",
            "residence_name",
            "entry_port",
            "port_name",
            "mode_name",
            "arrival_state",
            coalesce("state_name", fallback_label.scalar()).alias("state_name"),
            purpose_name().alias("purpose_name"),
        )
    )


def decode_arrival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals with their country, port, transport mode, state and purpose names."""
    star = Star(spark, data_dir)
    return with_names(star.arrivals, star.labels)


def flatten(star: Star) -> DataFrame:
    """Denormalize arrivals with calendar fields, state names and state population.

    The three state dimensions are merged into one materialized lookup with one row per state,
    so the joins neither shuffle nor fan out the fact rows.
    """
    state_population = aggregate_by_state(star.demographics).selectExpr(
        "state_code",
        "total_population AS state_population",
        "foreign_born AS state_foreign_born",
    )
    state_names = build_state_name_lookup(star.region, star.country, "state_code")
    state_lookup = materialize(state_names.join(state_population, "state_code", "full"))
    date_parts = ("date", "year", "month", "week", "weekday")
    arrival_calendar = star.calendar.selectExpr(
        *(f"{part} AS arrival_{part}" for part in date_parts)
    )
    departure_calendar = star.calendar.selectExpr(
        "date AS departure_date", "week AS departure_week"
    )
    return (
        star.arrivals.join(broadcast(arrival_calendar), "arrival_date", "left")
        .join(broadcast(departure_calendar), "departure_date", "left")
        .join(state_lookup, col("arrival_state") == col("state_code"), "left")
        .select(
            "immi_id",
            "residency",
            "entry_port",
            "arrival_state",
            *arrival_calendar.columns,
            "departure_week",
            *state_lookup.columns[1:],
        )
    )


def star_join_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table for BI, partitioned by month, to the lake at ``output``."""
    wide_df = flatten(Star(spark, data_dir))
    return Lake.at(spark, output).store(
        "arrivals_wide", wide_df, "arrival_year", "arrival_month"
    )
