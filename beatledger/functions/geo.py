"""Geospatial helpers for coordinates in degrees and the distances between them.

Spatial searches use *points*: Earth-centred Cartesian coordinates in km. The Euclidean distance between
two points (the chord length) increases monotonically with their great-circle distance, requires no
trigonometry, and has no edge cases at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, expr, floor, radians, sin, sqrt

from beatledger.functions import ColumnOrName, as_column
from beatledger.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Return true for finite coordinates other than (0, 0), the sentinel for an unknown location; never null."""
    lat, lon = as_column(lat), as_column(lon)
    not_null = lat.isNotNull() & lon.isNotNull()
    return not_null & is_finite(lat) & is_finite(lon) & ((lat != 0) | (lon != 0))


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    # Floating-point error can push the term just outside [0, 1], for instance between antipodes.
    return atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def to_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert the named coordinate columns to a Cartesian point: a struct of ``x``, ``y`` and ``z``."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return expr(
        f"named_struct('x', {xy_radius} * cos(radians({lon})), 'y', {xy_radius} * sin(radians({lon})),"
        f" 'z', {EARTH_RADIUS_KM}D * sin(radians({lat})))"
    )


def to_point_tuple(lat: float, lon: float) -> tuple[float, float, float]:
    """Convert a latitude and longitude to an ``(x, y, z)`` tuple, for use as literals in a query plan."""
    lat, lon = math.radians(lat), math.radians(lon)
    xy_radius = EARTH_RADIUS_KM * math.cos(lat)
    return (
        xy_radius * math.cos(lon),
        xy_radius * math.sin(lon),
        EARTH_RADIUS_KM * math.sin(lat),
    )


def chord_between(left_col: str, right_col: str) -> Column:
    """Return the chord length in km between the two named point columns."""
    return expr(
        "sqrt("
        + " + ".join(f"pow({left_col}.{axis} - {right_col}.{axis}, 2)" for axis in AXES)
        + ")"
    )


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return a row's ``cell_y`` and ``cell_x`` indices on a regular latitude/longitude grid."""
    return [
        floor(col("lat") * cells_per_degree).alias("cell_y"),
        floor(col("lon") * cells_per_degree).alias("cell_x"),
    ]


def explode_neighbour_offsets() -> Column:
    """Explode each row into the ``dy`` and ``dx`` offsets of a grid cell and its eight neighbours."""
    offsets = [
        f"named_struct('dy', {dy}, 'dx', {dx})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    return expr(f"inline(array({', '.join(offsets)}))")
