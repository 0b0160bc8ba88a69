"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def distance_km(origin: Column, dest: Column) -> Column:
    """Return the great-circle distance between two ``struct<lat, lng>`` points given in degrees.

    The result is null if either point is null. The haversine formula gives exactly 0 for identical
    points and is numerically stable for nearby ones.
    """

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lng_scale = cos(radians(origin["lat"])) * cos(radians(dest["lat"]))
    hav_angle = haversine(dest["lat"] - origin["lat"]) + lng_scale * haversine(
        dest["lng"] - origin["lng"]
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    )
