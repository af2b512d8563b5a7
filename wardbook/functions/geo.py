"""Geospatial functions using a spherical Earth model."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_STEPS_PER_DEGREE = 10**6


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def morton_code(latitude: Column, longitude: Column) -> Column:
    """Return the Morton (Z-order) code, which is unique per coordinate pair and usually preserves locality.

    The code interleaves the bits of both coordinates, in millionths of a degree. Parsing a
    binary string as base four spreads its bits into alternating positions.
    """

    def spread_bits(degrees: Column) -> Column:
        return F.conv(F.bin((degrees * _STEPS_PER_DEGREE).cast("long")), 4, 10).cast(
            "long"
        )

    return spread_bits(latitude + 90) * 2 + spread_bits(longitude + 180)


def morton_cell_code(point_code: Column, max_distance_km: float) -> Column:
    """Truncate a Morton code to the largest grid cell whose diameter is below ``max_distance_km``."""
    max_side_steps = (
        math.degrees(max_distance_km / EARTH_RADIUS_KM)
        / math.sqrt(2)
        * _STEPS_PER_DEGREE
    )
    return F.shiftright(point_code, 2 * math.floor(math.log2(max(max_side_steps, 1))))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centered ``x``, ``y`` and ``z`` in kilometers, avoiding date line and pole edge cases."""
    lat_rad = F.radians(latitude.cast("double"))
    lon_rad = F.radians(longitude.cast("double"))
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def euclidean_norm(components: Iterable[Column]) -> Column:
    first, *rest = [component**2 for component in components]
    return F.sqrt(sum(rest, first))


def chord_km(surface_km: float) -> float:
    """Return the chord length for a great-circle distance of ``surface_km``."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(point_a: list[Column], point_b: list[Column]) -> Column:
    """Return the great-circle distance between Cartesian points; accurate even for identical or antipodal ones."""
    difference_norm = euclidean_norm(a - b for a, b in zip(point_a, point_b))
    sum_norm = euclidean_norm(a + b for a, b in zip(point_a, point_b))
    return 2 * EARTH_RADIUS_KM * F.atan2(difference_norm, sum_norm)
