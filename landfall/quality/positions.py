"""Validate airport coordinates against their state's location before they are used in maps."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    isnull,
    lit,
    posexplode,
    when,
)

from landfall.functions.geo import (
    vector_to_lon_lat,
    great_circle_km,
    is_valid_coordinate,
    to_unit_vector,
)
from landfall.model.star import Star
from landfall.operators.groups import summarize_histogram
from landfall.storage.scratch import materialize

# Outlier threshold, as a multiple of the median airport distance from the region's centre.
MAX_SPREADS = 5.0
MIN_LIMIT_KM = 100.0
# Minimum number of valid positions a region needs for outlier detection.
MIN_POSITIONS = 3
# Medians use histograms, with bins of 1 km for distances and 1/1000 of Earth's radius for axes.
_STEPS_PER_RADIUS = 1000


def find_misplaced_airports(
    airports: DataFrame, max_spreads: float = MAX_SPREADS
) -> DataFrame:
    """Return airports with a coordinate ``fault`` and their distance from the region's centre.

    The fault is ``missing``; ``swapped`` if exchanging longitude and latitude would fix it;
    ``off_globe`` if out of range; ``far_from_state``; or ``unjudged`` if the region is null or has
    too few positions. Centre and spread are medians, so they are robust to outliers.
    """
    lon = col("coordinate_x")
    lat = col("coordinate_y")
    limit_km = greatest(col("spread_km") * max_spreads, lit(MIN_LIMIT_KM))
    fault = (
        when(lon.isNull() | lat.isNull(), "missing")
        .when(col("distance_km") <= limit_km, None)
        .when(_km_from_centre(lat, lon) <= limit_km, "swapped")
        .when(~is_valid_coordinate(lon, lat), "off_globe")
        .when(isnull("centre"), "unjudged")
        .otherwise("far_from_state")
    )
    return (
        airports.join(
            _compute_region_stats(
                airports.filter(is_valid_coordinate(lon, lat)), lon, lat
            ),
            "region",
            "left",
        )
        .withColumn("distance_km", _km_from_centre(lon, lat))
        .select("airport_id", "region", lon, lat, "distance_km", fault.alias("fault"))
        .dropna(subset="fault")
    )


def check_airport_positions(
    spark: SparkSession, data_dir: str, max_spreads: float = MAX_SPREADS
) -> DataFrame:
    """Find airports with coordinates missing, swapped, out of range or far from their state."""
    return find_misplaced_airports(Star(spark, data_dir).airport, max_spreads)


def _compute_region_stats(
    valid_positions: DataFrame, lon: Column, lat: Column
) -> DataFrame:
    """Compute each region's ``centre`` and ``spread_km``.

    Uses 3D unit vectors to avoid the longitude discontinuity at the antimeridian.
    """
    axis_bins = array(
        *(F.round(axis * _STEPS_PER_RADIUS) for axis in to_unit_vector(lon, lat))
    )
    axis_values = valid_positions.select(
        "region", posexplode(axis_bins).alias("axis", "value")
    )
    medians = _compute_medians(axis_values, ["region", "axis"]).filter(
        col("n_rows") >= MIN_POSITIONS
    )
    median_vector = (
        F.max(when(col("axis") == axis, col("median"))) for axis in range(3)
    )
    centres = materialize(
        medians.groupBy("region").agg(vector_to_lon_lat(*median_vector).alias("centre"))
    )
    rounded_km = F.round(_km_from_centre(lon, lat))
    distances = valid_positions.join(centres, "region").withColumn("value", rounded_km)
    spreads = _compute_medians(distances, ["region"]).selectExpr(
        "region", "median AS spread_km"
    )
    return materialize(centres.join(spreads, "region"))


def _compute_medians(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    histogram = rows.groupBy(*group, "value").agg(count("*").alias("n_rows"))
    return summarize_histogram(histogram, group, "value", {"median": Fraction(1, 2)})


def _km_from_centre(lon: Column, lat: Column) -> Column:
    distance = great_circle_km(
        lon, lat, col("centre.longitude"), col("centre.latitude")
    )
    return when(is_valid_coordinate(lon, lat), distance)
