"""Exact nearest-site search that scales to any number of sites.

Sites are indexed in a tree of nested cube grids. Each position traverses the tree from the coarsest grid to
the finest, with one join per level, pruning cubes that cannot contain its nearest site. A cube has at most
64 children and leaf cubes contain few sites, so the work per position is logarithmic in the number of sites,
regardless of spatial skew.

When there are too many sites to broadcast, every level requires a shuffle. In that case positions are first
joined directly to nearby sites, and only the unmatched positions traverse the tree.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from beatledger.functions import evaluate_once
from beatledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_between,
    arc_to_chord_km,
    haversine_km,
    to_point,
)
from beatledger.operators.joins import fits_broadcast, salted_join, spread
from beatledger.operators.ordering import min_row_per_group, top_per_group
from beatledger.operators.proximity import grid_cube_id, explode_nearby_cubes
from beatledger.scratch import materialize, materialize_parquet
from beatledger.session import get_broadcast_threshold

# Grids are refined by this factor until no cube exceeds _SITES_PER_CUBE or the side reaches one millimetre.
_REFINEMENT_FACTOR = 4
_SITES_PER_CUBE = 48
_MIN_CUBE_SIDE_KM = 1e-6

# Added to every upper bound, so that floating-point error cannot prune the true nearest site or a tie.
_TOLERANCE_KM = 1e-7

# Probe radii as multiples of the typical site spacing, and the cube side as a multiple of the probe radius.
_PROBE_RADIUS_FACTORS = (0.6, 1.8)
_PROBE_CUBE_RADII = 3

# Above this many sites in and around a cube, tree traversal is cheaper than computing every distance.
_MAX_SITES_PER_PROBE = 256

# The size of one cube's summary in a broadcast hash table.
_SUMMARY_BYTES = 152

# The distance to a cube's nearest site is at least the distance to its bounding box, and at most the root
# mean square distance to its sites, which is derived from their centroid and variance.
_MIN_DISTANCE_TERMS = (
    f"pow(greatest(_low_{a} - point.{a}, point.{a} - _high_{a}, 0D), 2)" for a in AXES
)
_CENTROID_DISTANCE_TERMS = (f"pow(point.{a} - _mean_{a}, 2)" for a in AXES)
_NEAREST_LOWER_BOUND = f"sqrt({' + '.join(_MIN_DISTANCE_TERMS)})"
_NEAREST_UPPER_BOUND = (
    f"sqrt({' + '.join(_CENTROID_DISTANCE_TERMS)} + _variance) + {_TOLERANCE_KM}D"
)

# The distance to any site in a cube is at most the distance to the farthest corner of its bounding box.
_MAX_DISTANCE_TERMS = (
    f"pow(greatest(point.{a} - _low_{a}, _high_{a} - point.{a}), 2)" for a in AXES
)
_FARTHEST_UPPER_BOUND = f"sqrt({' + '.join(_MAX_DISTANCE_TERMS)}) + {_TOLERANCE_KM}D"


class _Grid(NamedTuple):
    side: float
    sites_per_cube: float
    fits_broadcast: bool


def _build_grids(sites: DataFrame, root_side: float) -> list[_Grid]:
    """Return the grid levels needed to index the sites, coarsest first."""
    sides = [root_side]
    while sides[-1] > _MIN_CUBE_SIDE_KM:
        sides.append(sides[-1] / _REFINEMENT_FACTOR)
    cubes = sites.select(
        posexplode(array(*(grid_cube_id("other_point", side) for side in sides)))
    )
    level_stats = (
        cubes.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(count("*"), avg("count"), F.max("count"))
    )
    grids = []
    for level, num_cubes, avg_sites, max_sites in sorted(level_stats.collect()):
        if num_cubes <= _REFINEMENT_FACTOR**3:
            # Skip intermediate levels: these cubes are few enough to be direct children of the coarsest grid.
            del grids[1:]
        grids.append(
            _Grid(
                sides[level],
                avg_sites,
                num_cubes * _SUMMARY_BYTES
                <= get_broadcast_threshold(sites.sparkSession),
            )
        )
        if max_sites <= _SITES_PER_CUBE:
            break
    return grids or [_Grid(root_side, 0, True)]


def _summarize_cubes(sites: DataFrame, parent_side: float, side: float) -> DataFrame:
    cube_keys = [
        grid_cube_id("other_point", parent_side).alias("_cube"),
        grid_cube_id("other_point", side).alias("_child"),
    ]
    axis_stats = [
        f"{function}(other_point.{axis}) AS _{name}_{axis}"
        for name, function in (("low", "min"), ("high", "max"), ("mean", "avg"))
        for axis in AXES
    ]
    variance = (
        " + ".join(f"var_pop(other_point.{axis})" for axis in AXES) + " AS _variance"
    )
    site_hash_bounds = [
        "min(xxhash64(site)) AS _some_name",
        "max(xxhash64(site)) AS _another_name",
    ]
    return sites.groupBy(*cube_keys).agg(
        *map(expr, [*axis_stats, variance, *site_hash_bounds])
    )


def _open_cubes(
    frontier: DataFrame, contents: DataFrame, small: bool, how: str = "inner"
) -> DataFrame:
    if small:
        return frontier.join(broadcast(contents), "_cube", how)
    return salted_join(materialize(frontier), contents, ["_cube"], how)


def _is_eligible_site(other_than: str | None) -> Column:
    return expr(f"NOT site <=> {other_than}" if other_than else "true")


def _estimate_site_spacing(grids: list[_Grid]) -> float:
    """Estimate the distance between neighbouring sites from the finest grid with several sites per cube."""
    grid = next(
        (grid for grid in reversed(grids) if grid.sites_per_cube >= _REFINEMENT_FACTOR),
        grids[0],
    )
    return grid.side / math.sqrt(max(grid.sites_per_cube, 1))


def _probe_nearby_sites(
    positions: DataFrame, leaves: DataFrame, radius_km: float, other_than: str | None
) -> DataFrame:
    """Add a ``_nearest`` struct of distance and site; null if no site is in range or the cube is too dense."""
    max_chord_km = radius_km + _TOLERANCE_KM
    side = _PROBE_CUBE_RADII * (radius_km + _TOLERANCE_KM)
    replicated_sites = explode_nearby_cubes(
        leaves, "other_point", max_chord_km, side, "_cube"
    ).drop("other_point", "_turn")
    # One site over the limit is enough to detect dense cubes, which fall back to tree traversal.
    replicated_sites = top_per_group(
        replicated_sites, ["_cube"], ["site_lat"], _MAX_SITES_PER_PROBE + 1
    )
    site_struct = struct(
        "site",
        "site_lat",
        "site_lon",
        to_point("site_lat", "site_lon").alias("other_point"),
    )
    sites_by_cube = replicated_sites.groupBy("_cube").agg(
        collect_list(site_struct).alias("_sites")
    )
    sites_by_cube = sites_by_cube.filter(size("_sites") <= _MAX_SITES_PER_PROBE)

    indexed = positions.withColumn("point", to_point()).select(
        *positions.columns, grid_cube_id("point", side).alias("_cube")
    )
    joined = salted_join(indexed, sites_by_cube, ["_cube"], "left").withColumn(
        "point", evaluate_once(to_point())
    )
    joined = joined.select("*", posexplode_outer("_sites").alias("_place", "_site"))
    joined = joined.select(*indexed.columns, "point", "_place", "_site.*")
    # Always keep each position's first row, so positions with no site in range are not dropped.
    joined = joined.filter(
        (coalesce("_place", lit(0)) == 0)
        | (chord_between("point", "other_point") <= max_chord_km)
    )
    joined = joined.withColumn(
        "distance_km", haversine_km("lat", "lon", "site_lat", "site_lon")
    )
    valid_match = when(
        _is_eligible_site(other_than) & (col("distance_km") <= radius_km),
        struct("distance_km", "site"),
    )
    return materialize_parquet(
        joined.groupBy(*indexed.columns)
        .agg(F.min(valid_match).alias("_nearest"))
        .drop("_cube")
    )


def search_site_tree(
    positions: DataFrame,
    sites: DataFrame,
    max_km: float | None = None,
    other_than: str | None = None,
) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_km`` to rows with distinct ``lat`` and ``lon``.

    ``sites`` has the columns ``site``, ``site_lat`` and ``site_lon``. Ties are broken by the smallest site,
    nulls first. Positions with no site within ``max_km`` are dropped. ``other_than`` names a column of
    ``positions`` that holds the site to exclude for each row.
    """
    max_chord_km = (
        2 * EARTH_RADIUS_KM if max_km is None else arc_to_chord_km(max_km)
    ) + _TOLERANCE_KM
    distinct_sites = top_per_group(
        sites.distinct(),
        ["site_lat", "site_lon"],
        ["site"],
        2 if other_than else 1,
        "_turn",
    )
    leaves = materialize_parquet(
        distinct_sites.withColumn("other_point", to_point("site_lat", "site_lon"))
    )
    grids = _build_grids(leaves, 2 * max_chord_km)
    matches = []
    broadcast_sites = fits_broadcast(
        leaves.withColumn("_cube", grid_cube_id("other_point", grids[-1].side))
    )
    if not broadcast_sites:
        positions = materialize_parquet(positions)
        for radius_factor in _PROBE_RADIUS_FACTORS:
            probed = _probe_nearby_sites(
                positions,
                leaves,
                radius_factor * _estimate_site_spacing(grids),
                other_than,
            )
            matches.append(
                probed.filter("_nearest IS NOT NULL").select(
                    *positions.columns, "_nearest.*"
                )
            )
            positions = probed.filter("_nearest IS NULL").drop("_nearest")
    nearest = reduce(
        DataFrame.union,
        matches,
        _descend_tree(
            positions, leaves, grids, max_chord_km, broadcast_sites, other_than
        ),
    )
    return nearest if max_km is None else nearest.filter(col("distance_km") <= max_km)


def _descend_tree(
    positions: DataFrame,
    leaves: DataFrame,
    grids: list[_Grid],
    max_chord_km: float,
    broadcast_sites: bool,
    other_than: str | None,
) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_km``, dropping positions with none within ``max_chord_km``."""
    upper_bound = _NEAREST_UPPER_BOUND
    if other_than:
        upper_bound = f"if(_some_name = _another_name AND _some_name = xxhash64({other_than}), NULL, {_FARTHEST_UPPER_BOUND})"

    # As long as the grids are broadcast, this is the only shuffle of the positions.
    partitioned = spread(
        positions.withColumns(
            {"_position": xxhash64("lat", "lon"), "point": to_point()}
        ),
        "_position",
    )
    position_cols = partitioned.columns

    # Initialize the bound from the sites in each position's own cube, which prunes most searches to a single path.
    seed_grid = min(
        grids, key=lambda grid: abs(grid.sites_per_cube - _REFINEMENT_FACTOR)
    )
    indexed = partitioned.withColumn("_cube", grid_cube_id("point", seed_grid.side))
    bounded = _open_cubes(
        indexed,
        _summarize_cubes(leaves, seed_grid.side, seed_grid.side),
        seed_grid.fits_broadcast,
        "left",
    )
    bounded = bounded.selectExpr(
        *position_cols, f"least({upper_bound}, {max_chord_km!r}D) AS _bound"
    )

    frontier = explode_nearby_cubes(bounded, "point", "_bound", grids[0].side, "_cube")
    tightest_bound = least(
        "_bound", F.min("_at_most").over(Window.partitionBy("_position", "lat", "lon"))
    )
    for parent, grid in itertools.pairwise(grids):
        frontier = (
            _open_cubes(
                frontier,
                _summarize_cubes(leaves, parent.side, grid.side),
                grid.fits_broadcast,
            )
            .selectExpr(
                *position_cols,
                "_bound",
                "_child",
                f"{_NEAREST_LOWER_BOUND} AS _at_least",
                f"{upper_bound} AS _at_most",
            )
            .filter("_at_least <= _bound")
            .withColumn("_bound", tightest_bound)
            .filter("_at_least <= _bound")
            .selectExpr(*position_cols, "_bound", "_child AS _cube")
        )

    leaves = leaves.withColumn("_cube", grid_cube_id("other_point", grids[-1].side))
    candidates = (
        _open_cubes(frontier, leaves, broadcast_sites)
        .filter(
            _is_eligible_site(other_than)
            & (chord_between("point", "other_point") <= col("_bound"))
        )
        .withColumn("distance_km", haversine_km("lat", "lon", "site_lat", "site_lon"))
    )
    return min_row_per_group(
        candidates, ["_position", *positions.columns], ["distance_km", "site"]
    ).drop("_position")
