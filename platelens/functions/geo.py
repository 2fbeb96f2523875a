"""Point geometry and distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def point_geometry(lon: Column, lat: Column) -> Column:
    """Return a GeoJSON Point, or null if either coordinate is null. Ranges are not validated."""
    point = F.struct(
        F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")
    )
    return F.when(lon.isNotNull() & lat.isNotNull(), point)


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which feeds use for "unknown"."""
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return F.coalesce(is_valid, F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in whole metres using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    half_angle = F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return F.round(half_angle * (2 * EARTH_RADIUS_M)).cast("long")


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return F.struct(
        (axis_distance * F.cos(F.radians(lon))).alias("x"),
        (axis_distance * F.sin(F.radians(lon))).alias("y"),
        (F.sin(F.radians(lat)) * EARTH_RADIUS_M).alias("z"),
    )


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
