"""The city dimension: demographics, airports and entry ports joined on city name and state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, min_by, struct, trim

from landfall.functions.numbers import total
from landfall.functions.text import MISSING_PLACEHOLDER, normalize_place_name
from landfall.model.demographics import foreign_born_share
from landfall.model.lake import COMPLETE, Lake
from landfall.model.places import to_region_code, build_state_name_lookup
from landfall.model.star import Star
from landfall.model.tables import Table
from landfall.plans.build import load_table
from landfall.reports.ports import airports_by_town, count_by_port, get_domestic_ports

METRIC_COLUMNS = ("total_population", "foreign_born", "median_age")


def deduplicate_cities(demographics: DataFrame) -> DataFrame:
    """Return one row per ``town`` and state, ignoring case and surrounding whitespace in names."""
    population_desc_key = struct(-col("race_population").cast("bigint"), "race")
    return (
        demographics.filter(
            (col("city_name") != MISSING_PLACEHOLDER)
            & (col("state_code") != MISSING_PLACEHOLDER)
        )
        .groupBy(normalize_place_name("city_name").alias("town"), "state_code")
        .agg(
            F.min(trim("city_name")).alias("city_name"),
            *(F.max(name).alias(name) for name in METRIC_COLUMNS),
            min_by("race", population_desc_key).alias("largest_race"),
        )
    )


def city_rows(star: Star) -> DataFrame:
    """Build one row per city with demographic metrics and airport, port and arrival counts."""
    port_totals = (
        get_domestic_ports(star.labels)
        .join(count_by_port(star.arrivals), "port_code", "left")
        .groupBy(normalize_place_name("city").alias("town"), "state_code")
        .agg(count("*").alias("n_ports"), total("n_arrivals").alias("n_arrivals"))
    )
    count_columns = ["n_airports", "n_ports", "n_arrivals"]
    return (
        deduplicate_cities(star.demographics)
        .join(port_totals, ["town", "state_code"], "left")
        .join(
            build_state_name_lookup(star.region, star.country, "state_code"),
            "state_code",
            "left",
        )
        .withColumn("region", to_region_code("state_code"))
        .join(airports_by_town(star.airport), ["region", "town"], "left")
        .select(
            concat_ws(", ", "town", "state_code").alias("city_key"),
            "city_name",
            "state_code",
            "state_name",
            *METRIC_COLUMNS,
            foreign_born_share(),
            "largest_race",
            *count_columns,
        )
        .fillna(0, count_columns)
    )


CITY = Table(
    name="city",
    key="city_key",
    columns={
        "city_key": ("string", "The name in lower case, a comma and the state's code"),
        "city_name": (
            "string",
            "Name without padding; in lower case it joins port.city",
        ),
        "state_code": ("string", "The city's state; joins region.state_code"),
        "state_name": ("string", "Name of that state, if it is listed"),
        "total_population": ("int", "Residents; 0 if unknown"),
        "foreign_born": ("int", "Residents born abroad; 0 if unknown"),
        "median_age": ("double", "Median age of the residents; 0 if unknown"),
        "foreign_born_share": (
            "double",
            "The part of the residents that was born abroad",
        ),
        "largest_race": ("string", "The group with most residents"),
        "n_airports": ("bigint", "Airports that serve the city"),
        "n_ports": ("bigint", "Entry ports in the city"),
        "n_arrivals": (
            "bigint",
            "Arrivals through those ports, when the table was built",
        ),
    },
    build=city_rows,
)


def city_dimension(star: Star) -> DataFrame:
    """Read the city dimension from the lake if it is complete; otherwise compute it."""
    lake = Lake(star.spark, star.data_dir)
    return lake.read(CITY) if lake.status(CITY) == COMPLETE else city_rows(star)


def build_city_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the city dimension, write it to the lake at ``output`` and return the stored table."""
    lake = Lake.at(spark, output)
    table_exists = lake.status(CITY) is not None
    load_table(lake, CITY, CITY.build(Star(spark, data_dir)), overwrite=table_exists)
    return lake.read(CITY)
