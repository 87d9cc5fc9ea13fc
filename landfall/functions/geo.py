"""Coordinate and distance expressions for a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Return whether longitude and latitude are both within their valid ranges."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def to_unit_vector(
    longitude: Column | str, latitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert coordinates to a unit vector, avoiding edge cases at the poles and antimeridian."""
    lon = radians(longitude)
    lat = radians(latitude)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def vector_to_lon_lat(x: Column, y: Column, z: Column) -> Column:
    """Convert a vector of any magnitude to a struct of ``longitude`` and ``latitude``."""
    return struct(
        degrees(atan2(y, x)).alias("longitude"),
        degrees(atan2(z, hypot(x, y))).alias("latitude"),
    )


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance between two points, in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
