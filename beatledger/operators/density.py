"""Exact DBSCAN clustering of weighted points (Ester et al., 1996).

Points are bucketed into grid cubes narrower than the radius. When cube occupancy is low, neighbours are
found by a radius join. That would be quadratic on dense data, so there candidates are pruned with
cube-to-cube and then point-to-cube distance bounds. Two points are compared only if the search radius
of one partially covers the cube of the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from beatledger.functions.geo import AXES, chord_between, arc_to_chord_km, to_point
from beatledger.operators.components import connected_components
from beatledger.operators.joins import (
    broadcast_or_salted_join,
    lookup_join,
    salted_join,
    spread,
)
from beatledger.operators.ordering import min_row_per_group, number_rows
from beatledger.operators.proximity import grid_cube_id, pairs_within
from beatledger.scratch import materialize

# Use the radius join when a point's cube holds at most this many points, averaged over all points.
SPARSE_OCCUPANCY = 32

_CUBES_PER_RADIUS = 2

# Pads each cube's bounds, so that floating-point error cannot make a borderline case skip the exact check.
_TOLERANCE_KM = 1e-9

# A cube ID and the bounding sphere of its points: centre (``point``) and radius (``extent``).
_CUBE = ["cube", "point", "extent"]
_OTHER_CUBE = [f"other_{name}" for name in _CUBE]


def density_clusters(
    positions: DataFrame, radius_km: float, min_weight: float
) -> DataFrame:
    """Add ``is_core`` and ``cluster_no`` to distinct rows of ``lat``, ``lon`` and ``weight``.

    A point is core if the total weight within the radius, including its own, is at least ``min_weight``.
    Core points within the radius of each other share a cluster. A non-core point joins the cluster of the
    smallest core point within the radius, by ``lat`` and then ``lon``, or is noise with a null cluster.
    Clusters are numbered from 1 in order of their smallest core point.
    """
    points = spread(positions, "lat", "lon").withColumns(
        {"key": struct("lat", "lon"), "point": to_point()}
    )
    points = materialize(
        points.withColumn("cube", grid_cube_id("point", radius_km / _CUBES_PER_RADIUS))
    )
    occupancy = (
        points.groupBy("cube")
        .count()
        .selectExpr("sum(pow(count, 2)) / sum(count)")
        .first()[0]
        or 0
    )
    search = (_PairSearch if occupancy <= SPARSE_OCCUPANCY else _CubeSearch)(
        points, radius_km, min_weight
    )

    flagged = materialize(search.mark_cores())
    cores = materialize(search.group_cores(flagged.filter("is_core")))
    non_cores = flagged.filter("NOT is_core")
    cluster_ids = number_rows(
        min_row_per_group(cores, ["group"], ["lat", "lon"]),
        ["lat", "lon"],
        "cluster_no",
    )
    cores = broadcast_or_salted_join(
        cores, cluster_ids.select("group", "cluster_no"), ["group"]
    )

    nearby_cores = search.cores_near(
        non_cores, cores.withColumn("value", struct("lat", "lon", "cluster_no"))
    )
    borders = nearby_cores.groupBy("key").agg(
        F.min("value")["cluster_no"].alias("cluster_no")
    )
    columns = [*positions.columns, "is_core", "cluster_no"]
    return cores.select(*columns).union(
        non_cores.hint("merge").join(borders, "key", "left").select(*columns)
    )


def _merge_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``group`` so that groups connected by ``edges`` share one ID."""
    merged = broadcast_or_salted_join(
        df,
        connected_components(edges.distinct()).toDF("group", "merged"),
        ["group"],
        "left",
    )
    return merged.withColumn("group", coalesce("merged", "group")).select(*df.columns)


class _PairSearch:
    """Neighbour search using a radius join on the points."""

    def __init__(self, points: DataFrame, radius_km: float, min_weight: float):
        self.placed = points
        self.radius_km = radius_km
        self.min_weight = min_weight

    def mark_cores(self) -> DataFrame:
        """Return all points with an ``is_core`` flag."""
        nearby = self._with_values(
            self.placed, self.placed.withColumn("value", col("weight"))
        )
        return nearby.groupBy(*self.placed.columns).agg(
            (F.sum("value") >= self.min_weight).alias("is_core")
        )

    def group_cores(self, cores: DataFrame) -> DataFrame:
        """Add a ``group`` ID per cluster. Core points in the same cube are always connected."""
        edges = self._with_values(cores, cores.withColumn("value", col("cube"))).select(
            "cube", "value"
        )
        return _merge_groups(
            cores.withColumn("group", col("cube")), edges.filter("cube < value")
        )

    def cores_near(self, non_cores: DataFrame, cores: DataFrame) -> DataFrame:
        """Pair each non-core ``key`` with the ``value`` of cores within the radius, always including the minimum."""
        return self._with_values(non_cores, cores).select("key", "value")

    def _with_values(self, df: DataFrame, targets: DataFrame) -> DataFrame:
        return pairs_within(
            df, targets.selectExpr("value", "point AS other_point"), self.radius_km
        )


class _CubeSearch:
    """Neighbour search equivalent to :class:`_PairSearch` that uses cube-level bounds to skip point comparisons."""

    def __init__(self, points: DataFrame, radius_km: float, min_weight: float):
        self.placed = points
        self.radius_km = radius_km
        self.min_weight = min_weight
        lower, upper = (
            [f"{bound}(point.{axis})" for axis in AXES] for bound in ("min", "max")
        )
        centre = ", ".join(
            f"({a} + {b}) / 2 AS {axis}" for axis, a, b in zip(AXES, lower, upper)
        )
        diagonal_sq = " + ".join(f"pow({b} - {a}, 2)" for a, b in zip(lower, upper))
        sphere = expr(f"struct({centre})"), expr(
            f"sqrt({diagonal_sq}) / 2 + {_TOLERANCE_KM}D"
        )
        cubes = materialize(
            spread(points.groupBy("cube").agg(*sphere, F.sum("weight")), "cube").toDF(
                *_CUBE, "weight"
            )
        )

        # Dense cubes may contain core points (``possibly``); some are guaranteed to contain only cores (``surely``).
        may_have_cores = (F.sum("weight") >= min_weight).alias("possibly")
        has_only_cores = (expr("sum(if(wholly, weight, 0))") >= min_weight).alias(
            "surely"
        )
        bounds = (
            self._with_neighbours(cubes, cubes)
            .groupBy(*_CUBE)
            .agg(may_have_cores, has_only_cores)
        )
        self.dense = materialize(bounds.filter("possibly"))
        self.neighbours = materialize(
            self._with_neighbours(self.dense, cubes).drop("weight")
        )

    def mark_cores(self) -> DataFrame:
        """Add ``is_core``, computing exact weights only in dense cubes where the bounds are inconclusive."""
        bounded = materialize(
            broadcast_or_salted_join(
                self.placed, self.dense.select("cube", "surely"), ["cube"], "left"
            )
        )
        weights = self.placed.withColumn("value", col("weight"))
        nearby = self._values_near(
            bounded.filter("NOT surely"), self.neighbours, weights, F.sum
        )
        exact_flags = nearby.groupBy("key").agg(
            (F.sum("value") >= self.min_weight).alias("counted")
        )
        is_core = coalesce("counted", "surely", lit(False)).alias("is_core")
        return (
            bounded.hint("merge")
            .join(exact_flags, "key", "left")
            .select(*self.placed.columns, is_core)
        )

    def group_cores(self, cores: DataFrame) -> DataFrame:
        """Merge cubes entirely within the radius of each other, then compare points only between adjacent groups."""
        groups = cores.selectExpr("cube", "cube AS group").distinct()
        groups = materialize(
            _merge_groups(
                groups,
                self._facing(groups).filter("wholly").select("group", "other_group"),
            )
        )
        cores = materialize(broadcast_or_salted_join(cores, groups, ["cube"]))
        keyed_cores = cores.selectExpr(
            "cube", "point", "group AS key", "group AS value"
        )
        return _merge_groups(
            cores,
            self._values_near(keyed_cores, self._facing(groups), keyed_cores, F.min),
        )

    def cores_near(self, non_cores: DataFrame, cores: DataFrame) -> DataFrame:
        """Find cores within the radius of non-core points by reversing the dense cubes' neighbour pairs."""
        reversed_pairs = self.neighbours.select("other_cube", *_CUBE).toDF(
            "cube", *_OTHER_CUBE
        )
        return self._values_near(non_cores, reversed_pairs, cores, F.min)

    def _with_neighbours(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pair cubes that may have points within the radius of each other; ``wholly`` is true if all must be."""
        margin = self.radius_km * math.sqrt(3) / _CUBES_PER_RADIUS
        pairs = pairs_within(
            left.select(*_CUBE),
            right.toDF(*_OTHER_CUBE, "weight"),
            self.radius_km,
            margin_km=margin,
        )
        distance = chord_between("point", "other_point")
        extents = col("extent") + col("other_extent")
        max_chord = arc_to_chord_km(self.radius_km)
        return pairs.filter(distance - extents <= max_chord).withColumn(
            "wholly", distance + extents <= max_chord
        )

    def _facing(self, groups: DataFrame) -> DataFrame:
        """Return the unique pairs of neighbouring cubes that belong to different groups."""
        pairs = (
            self.neighbours.filter("cube < other_cube")
            .hint("merge")
            .join(groups, "cube")
            .hint("merge")
        )
        return pairs.join(
            groups.toDF("other_cube", "other_group"), "other_cube"
        ).filter("group != other_group")

    def _values_near(
        self,
        df: DataFrame,
        cube_pairs: DataFrame,
        targets: DataFrame,
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        """Pair each row's ``key`` with the ``value`` of targets within the radius, searching only ``cube_pairs``.

        A cube entirely within the radius yields one pre-aggregated value; partial overlaps are checked per point.
        """
        distance = chord_between("point", "other_point")
        max_chord = arc_to_chord_km(self.radius_km)
        candidates = (
            lookup_join(
                df.select("key", "cube", "point"),
                cube_pairs.select("cube", *_OTHER_CUBE),
                ["cube"],
                "inner",
            )
            .filter(distance - col("other_extent") <= max_chord)
            .select(
                "key",
                "point",
                "other_cube",
                (distance + col("other_extent") <= max_chord).alias("inside"),
            )
        )
        per_point = targets.selectExpr(
            "cube AS other_cube", "false AS inside", "value", "point AS other_point"
        )
        per_cube = per_point.groupBy("other_cube").agg(
            lit(True).alias("inside"), agg_func("value").alias("value")
        )
        values = per_point.unionByName(per_cube, allowMissingColumns=True)
        joined = salted_join(
            materialize(candidates), values, ["other_cube", "inside"], many_to_many=True
        )
        return joined.filter(col("inside") | (distance <= max_chord)).select(
            "key", "value"
        )
