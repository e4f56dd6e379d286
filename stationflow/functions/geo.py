"""Geospatial column expressions. A point is a struct of ``lttd`` and ``lgtd`` in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000


def point(latitude: str, longitude: str) -> Column:
    """Build a point struct from a latitude and a longitude."""
    return expr(f"struct({latitude} AS lttd, {longitude} AS lgtd)")


def is_position(latitude: str, longitude: str) -> Column:
    """Return whether the coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    return expr(
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0)"
    )


def distance_m(point_a: str, point_b: str) -> Column:
    """Compute the great-circle distance between two points in metres, using the haversine formula."""
    lat_term = f"sin(radians({point_b}.lttd - {point_a}.lttd) / 2)"
    lon_term = f"sin(radians({point_b}.lgtd - {point_a}.lgtd) / 2)"
    cos_product = f"cos(radians({point_a}.lttd)) * cos(radians({point_b}.lttd))"
    return expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(pow({lat_term}, 2) + {cos_product} * pow({lon_term}, 2)))"
    )
