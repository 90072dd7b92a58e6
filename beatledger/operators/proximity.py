"""Spherical radius joins, implemented as equi-joins on a 3D grid of cubes.

Inputs must have point columns; see :func:`beatledger.functions.geo.to_point`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from beatledger.functions.geo import AXES, chord_between, arc_to_chord_km
from beatledger.operators.joins import fits_broadcast, salted_join


def grid_cube_id(point_col: str, side_km: float) -> Column:
    """Return the ID of the grid cube that contains the point in ``point_col``."""
    return expr(
        f"xxhash64({', '.join(f'floor({point_col}.{axis} / {side_km!r}D)' for axis in AXES)})"
    )


def explode_nearby_cubes(
    df: DataFrame,
    point_col: str,
    range_km: float | str,
    side_km: float,
    output_col: str,
) -> DataFrame:
    """Emit one row per cube within ``range_km`` (a constant or column name) of the point along every axis."""
    range_sql = range_km if isinstance(range_km, str) else f"{range_km!r}D"
    for axis in AXES:
        first, last = (
            f"floor(({point_col}.{axis} {sign} {range_sql}) / {side_km!r}D)"
            for sign in "-+"
        )
        df = df.withColumn(f"_cube_{axis}", expr(f"explode(sequence({first}, {last}))"))
    index_cols = [f"_cube_{axis}" for axis in AXES]
    return df.withColumn(output_col, xxhash64(*index_cols)).drop(*index_cols)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    on: Sequence[str] = (),
    cube_radii: float = 2,
    margin_km: float = 0,
) -> DataFrame:
    """Join rows where ``left.point`` and ``right.other_point`` are at most ``radius_km`` apart.

    ``on`` lists additional join keys; all other column names must differ between the two sides. Each row of
    ``right`` is replicated to the cubes in range (at most eight), so each pair is matched exactly once.
    ``cube_radii`` is the cube side as a multiple of the radius: larger cubes mean less replication but more
    candidate pairs, which pays off when ``on`` is selective. ``margin_km`` is added to the maximum chord
    distance, for points that represent a region.

    Both inputs are read more than once and should be plain scans or materialized.
    """
    if radius_km <= 0 or cube_radii < 2:
        raise ValueError(
            "The radius must be positive and a cube at least two radii wide."
        )
    max_chord_km = arc_to_chord_km(radius_km) + margin_km
    side_km = max_chord_km * cube_radii
    join_keys = ["_cube", *on]
    indexed_left = left.withColumn("_cube", grid_cube_id("point", side_km))
    replicated_right = explode_nearby_cubes(
        right, "other_point", max_chord_km, side_km, "_cube"
    )
    if fits_broadcast(right, copies=8):
        joined = indexed_left.join(broadcast(replicated_right), join_keys)
    else:
        joined = salted_join(
            indexed_left, replicated_right, join_keys, many_to_many=True
        )
    return joined.filter(chord_between("point", "other_point") <= max_chord_km).drop(
        "_cube"
    )
