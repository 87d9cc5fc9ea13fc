"""The demographics fact table and its rollups.

The grain is one row per city and race, with city-level metrics repeated on each row. Every
rollup therefore aggregates by city first, taking the maximum where a value has been revised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from landfall.functions.numbers import null_to_zero, safe_divide, total
from landfall.functions.text import fill_missing_text
from landfall.operators.repeats import distinct_rows
from landfall.sources.delimited import cast_columns
from landfall.sources.schemas import CITY_FIELDS

CITY_KEY = ("city_name", "state_code")
POPULATION_COLUMNS = (
    "total_population",
    "male_population",
    "female_population",
    "foreign_born",
)
CITY_METRICS = ("median_age", "avg_household_size", *POPULATION_COLUMNS)


def demographics_rows(raw: DataFrame) -> DataFrame:
    """Build the demographics table from raw city data in which every column is a string."""
    return build_demographics(raw.select(*cast_columns(CITY_FIELDS)))


def build_demographics(cities_df: DataFrame) -> DataFrame:
    """Fill missing values in typed city records, deduplicate, and add a surrogate ``id``.

    The id is a hash of the row. It needs no coordination and is stable across task retries,
    rebuilds and per-state refreshes; the key check would report a collision.
    """
    columns = {
        "city_name": fill_missing_text("city"),
        "state_code": fill_missing_text("state_code"),
        "median_age": null_to_zero("median_age"),
        "male_population": null_to_zero("male_population"),
        "female_population": null_to_zero("female_population"),
        "total_population": null_to_zero("total_population"),
        "foreign_born": null_to_zero("foreign_born"),
        "avg_household_size": null_to_zero("average_household_size"),
        "race": fill_missing_text("race"),
        "race_population": null_to_zero("count"),
    }
    deduplicated_df = distinct_rows(cities_df.withColumns(columns).select(*columns))
    return deduplicated_df.select(xxhash64(*columns).alias("id"), *columns)


def get_city_metrics(demographics_df: DataFrame) -> DataFrame:
    """Return one row per city with the maximum of each city-level metric."""
    return demographics_df.groupBy(*CITY_KEY).agg(
        *(F.max(name).alias(name) for name in CITY_METRICS)
    )


def foreign_born_share() -> Column:
    """Return the foreign-born share of a city's or state's population."""
    return safe_divide("foreign_born", "total_population").alias("foreign_born_share")


def arrivals_per_1000() -> Column:
    """Return ``n_arrivals`` per 1,000 residents of a city or state."""
    return safe_divide(col("n_arrivals") * 1000, "total_population").alias(
        "arrivals_per_1000"
    )


def aggregate_by_state(demographics_df: DataFrame) -> DataFrame:
    """Sum city populations by state and compute the population-weighted mean of median ages."""
    age = col("median_age")
    population = col("total_population")
    is_valid = (age > 0) & (population > 0)
    states_df = (
        get_city_metrics(demographics_df)
        .groupBy("state_code")
        .agg(
            count("*").alias("n_cities"),
            *(F.sum(name).alias(name) for name in POPULATION_COLUMNS),
            safe_divide(
                total(age * population, is_valid), total(population, is_valid)
            ).alias("mean_city_age"),
        )
    )
    return states_df.select(
        "state_code",
        "n_cities",
        *POPULATION_COLUMNS,
        foreign_born_share(),
        "mean_city_age",
    )


def compute_race_shares(demographics_df: DataFrame) -> DataFrame:
    """Return one row per state and listed race, with ``race_share`` and the state's population."""
    race_totals_df = (
        demographics_df.groupBy(*CITY_KEY, "race")
        .agg(F.max("race_population").alias("people"))
        .groupBy("state_code", "race")
        .agg(F.sum("people").alias("people"))
    )
    return race_totals_df.join(
        aggregate_by_state(demographics_df), "state_code"
    ).select(
        "state_code",
        "race",
        "total_population",
        safe_divide("people", "total_population").alias("race_share"),
    )
