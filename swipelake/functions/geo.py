"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_coordinates_in_range() -> Column:
    """Check that `lat` and `lon` are within their valid ranges (inclusive)."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def has_valid_location() -> Column:
    """Check that `lat` and `lon` are in range and not (0, 0), which terminals report when they have no GPS fix."""
    return has_coordinates_in_range() & ((F.col("lat") != 0) | (F.col("lon") != 0))


def haversine_distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance in km between two points using the haversine formula."""

    def haversine(start: str, end: str) -> Column:
        return F.sin(F.radians(F.col(end) - F.col(start)) / 2) ** 2

    hav_angle = haversine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon1, lon2)
    # Clamp to 1: floating-point error can push the value slightly higher for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
