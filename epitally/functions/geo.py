"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_point(lat: str = "lat", long_: str = "long_") -> Column:
    """Return whether the coordinates are in range and not the placeholder (0, 0). Never null."""
    in_range = (F.abs(lat) <= 90) & (F.abs(long_) <= 180)
    return coalesce(in_range & ((col(lat) != 0) | (col(long_) != 0)), lit(False))


def distance_metres(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine great-circle distance, rounded to the nearest metre."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    long_term = F.pow(sin(radians(long_b - long_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * long_term
    metres = 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))
    return floor(metres + 0.5).cast("int")


def cartesian(lat: Column, long_: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres.

    These have no discontinuity at the antimeridian or the poles.
    """
    axis_distance = EARTH_RADIUS_METRES * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(long_)),
        "y": axis_distance * sin(radians(long_)),
        "z": EARTH_RADIUS_METRES * sin(radians(lat)),
    }


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    half_angle = min(arc_metres / (2 * EARTH_RADIUS_METRES), math.pi / 2)
    return 2 * EARTH_RADIUS_METRES * math.sin(half_angle)
