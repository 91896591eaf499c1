"""Geospatial distance functions and coordinates for a 3D grid index.

Spatial searches use Earth-centred (ECEF) coordinates, so the poles and the antimeridian need no
special handling. Chord length increases monotonically with great-circle distance, so 3D bounding
boxes give exact bounds on surface distances.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Padding for distance bounds, well above any floating-point error in a coordinate.
TOLERANCE_KM = 1e-8


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def pairwise_chord_distances(
    points: Sequence[np.ndarray], other_points: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the chord distance matrix of two point sets, each given as one array per axis."""
    deltas = map(np.subtract.outer, points, other_points)
    return np.sqrt(sum(delta * delta for delta in deltas))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in kilometres."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }


def euclidean_norm(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    first, *rest = [component * component for component in components]
    return F.sqrt(sum(rest, first))


def z_order(lat: Column, lon: Column) -> Column:
    """Return a point's Z-order (Morton) index. Nearby points tend to have nearby indices."""

    def spread_bits(degrees: Column) -> Column:
        quantised = F.floor(F.pmod(degrees + 180, F.lit(360.0)) / 360 * (2**31 - 1))
        # Parsing the binary digits as base 4 inserts a zero bit before each one.
        return F.conv(F.bin(quantised), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)
