"""Airport reports: counts by state and type, and nearest-hub assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, nullif

from landfall.functions.geo import is_valid_coordinate
from landfall.functions.text import MISSING_PLACEHOLDER
from landfall.model.places import HUB_TYPE, build_state_name_lookup
from landfall.model.star import Star
from landfall.operators.nearest import find_nearest_neighbour
from landfall.storage.scratch import materialize


def count_airports(
    airport: DataFrame, region: DataFrame, country: DataFrame
) -> DataFrame:
    """Count distinct airports and municipalities by region and type; add state and country names."""
    counts = airport.groupBy("region", "airport_type").agg(
        count_distinct("airport_id").alias("n_airports"),
        count_distinct(nullif("municipality", lit(MISSING_PLACEHOLDER))).alias(
            "n_municipalities"
        ),
    )
    state_lookup = build_state_name_lookup(region, country, "country_state")
    return counts.join(
        state_lookup, col("region") == col("country_state"), "left"
    ).select(
        "region",
        "airport_type",
        "state_name",
        "country_name",
        "n_airports",
        "n_municipalities",
    )


def snowflake_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport counts by state and type, joined to the region and country dimensions."""
    star = Star(spark, data_dir)
    return count_airports(star.airport, star.region, star.country)


def assign_hubs(airport: DataFrame, hub_type: str) -> DataFrame:
    """Assign each airport with valid coordinates its nearest other hub, or null if none exists."""
    lon = col("coordinate_x")
    lat = col("coordinate_y")
    locations = materialize(
        airport.filter(isnotnull("airport_id") & is_valid_coordinate(lon, lat)).select(
            col("airport_id").alias("id"),
            lon.alias("lon"),
            lat.alias("lat"),
            (col("airport_type") == hub_type).alias("is_hub"),
        )
    )
    nearest_hubs = find_nearest_neighbour(
        locations.drop("is_hub"), locations.filter("is_hub").drop("is_hub")
    )
    assignments = locations.select("id").distinct().join(nearest_hubs, "id", "left")
    return assignments.toDF("airport_id", "hub_id", "distance_km")


def nearest_hub_airport(
    spark: SparkSession, data_dir: str, hub_type: str = HUB_TYPE
) -> DataFrame:
    """Report each airport's nearest hub and the distance to it, for catchment maps."""
    return assign_hubs(Star(spark, data_dir).airport, hub_type)
