"""Count the nearby reports that precede each report within a look-back window.

A direct self-join is quadratic at a busy address. Instead, time is split into blocks as long as the
window, and reports with the same position and block are aggregated into a bucket (the ``stop`` column).
Each report probes the nearby buckets in its own and the previous block. A bucket contributes its total
if it lies entirely within the window, and otherwise a running count up to the window boundary.

A small grid cube that is dense with positions forms a single bucket. Only probes whose radius partially
covers it descend into its child buckets, which are smaller cubes or single positions.

Counts are additive only if no report is in two buckets. A report with versions at several times or
positions therefore gets its own buckets, keyed by ``owner``, and is counted once per owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from beatledger.functions.geo import AXES, chord_between, arc_to_chord_km, to_point
from beatledger.operators.joins import (
    broadcast_or_salted_join,
    lookup_join,
    salted_join,
)
from beatledger.operators.proximity import pairs_within
from beatledger.scratch import materialize

# A cube with several positions is one bucket if it has more distinct (position, time) rows than this in a block.
CROWDED_MOMENTS = 64

# Grid resolutions, from coarsest to finest.
_CUBES_PER_RADIUS = (2, 8, 32, 128)

# Pads a dense bucket's bounds, so floating-point error cannot misclassify it as fully inside or outside a radius.
_TOLERANCE_KM = 1e-9

_PROBE_COLUMNS = ("leader", "time", "block", "owner", "point")


def count_preceding_events(
    events: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    """Return each ``id`` with its distinct predecessor count (``forerunners``) and ``min_gap_seconds`` to any of them.

    ``events`` must have non-null ``id``, ``lat``, ``lon`` and ``time`` in seconds. An id precedes
    another if one of its events lies within the radius of one of the other's and is strictly earlier,
    by at most the window.
    """
    if radius_km <= 0 or window_seconds <= 0:
        raise ValueError("The radius and the window must be positive.")
    events = materialize(events.select("id", "lat", "lon", "time").distinct())
    multi_version_ids = (
        events.groupBy("id").count().filter("count > 1").selectExpr("id", "id AS owner")
    )
    events = lookup_join(events, multi_version_ids, ["id"])

    # Single-version reports with the same position and time share their predecessors; the smallest id represents them.
    keys = ["lat", "lon", "time"]
    groups = events.groupBy(*keys, "owner").agg(
        F.min("id").alias("leader"), count("*").alias("weight")
    )
    groups = materialize(
        groups.withColumn("block", floor(col("time") / window_seconds))
    )
    counts = _add_up(
        reduce(
            lambda acc, df: acc.union(df),
            _count_bucket_matches(groups, radius_km, window_seconds),
        )
    )

    multi_report_groups = groups.filter("weight > 1").select(*keys, "leader")
    single_version_events = broadcast_or_salted_join(
        events.filter("owner IS NULL"), multi_report_groups, keys, "left"
    )
    id_to_leader = single_version_events.select(
        "id", coalesce("leader", "id").alias("leader")
    )
    id_to_leader = id_to_leader.union(
        groups.filter("owner IS NOT NULL").select("owner", "leader").distinct()
    )
    return lookup_join(id_to_leader, counts, ["leader"]).select(
        "id", coalesce("forerunners", lit(0)).alias("forerunners"), "min_gap_seconds"
    )


def _count_bucket_matches(
    event_groups: DataFrame, radius_km: float, window: int
) -> Iterator[DataFrame]:
    """Yield report counts for the buckets entirely within each probe's radius, one grid level at a time."""
    chord_km = arc_to_chord_km(radius_km)
    members = event_groups.withColumns({"point": to_point(), "parent": lit(0)})
    probes = members.select(*_PROBE_COLUMNS)
    for side_km in (*(chord_km / resolution for resolution in _CUBES_PER_RADIUS), 0):
        members = _assign_buckets(members, side_km)
        buckets = _summarise_buckets(members)
        join_buckets = partial(
            _join_candidate_buckets, probes, radius_km=radius_km, window=window
        )
        point_buckets = buckets.filter("stop.side = 0")
        cube_buckets = buckets.filter("stop.side > 0")
        matches = join_buckets(point_buckets)
        interval_matches = join_buckets(point_buckets.filter("first < last"))
        if cube_buckets.isEmpty():
            yield _count_reports_in_window(matches, interval_matches, members, window)
            return

        # If one version of a report must descend into a cube, all of them do, to avoid double counting.
        must_descend = F.max(expr("km + extent") > chord_km).over(
            Window.partitionBy("leader", "stop")
        )
        cube_matches = materialize(
            join_buckets(cube_buckets, margin_km=side_km + _TOLERANCE_KM).withColumn(
                "enters", must_descend
            )
        )
        contained = cube_matches.filter("NOT enters").drop("enters")
        to_refine = cube_matches.filter("enters")
        yield _count_reports_in_window(
            matches.union(contained), interval_matches.union(contained), members, window
        )
        if to_refine.isEmpty():
            return
        probes = to_refine.select(*_PROBE_COLUMNS, col("stop").alias("parent"))
        members = materialize(
            members.filter("stop.side > 0").withColumn("parent", col("stop"))
        )


def _bucket_key(side_km: float, *coordinates: str) -> Column:
    axis_cols = (
        expr(f"double({value})").alias(axis) for axis, value in zip(AXES, coordinates)
    )
    return struct(lit(float(side_km)).alias("side"), *axis_cols, "block", "owner")


def _assign_buckets(members: DataFrame, side_km: float) -> DataFrame:
    """Set each row's bucket key (``stop``) to its grid cube if that cube is dense, otherwise to its position."""
    position_key = _bucket_key(0, "lat", "lon", "0")
    if not side_km:
        return members.withColumn("stop", position_key)
    gridded = members.withColumn(
        "stop",
        _bucket_key(side_km, *(f"floor(point.{axis} / {side_km!r}D)" for axis in AXES)),
    )
    is_dense = expr(
        f"count(*) > {CROWDED_MOMENTS} AND (min(lat) < max(lat) OR min(lon) < max(lon)) AS crowded"
    )
    flagged = lookup_join(
        gridded, gridded.groupBy("stop").agg(is_dense).filter("crowded"), ["stop"]
    )
    return flagged.withColumn(
        "stop", when(col("crowded"), col("stop")).otherwise(position_key)
    ).drop("crowded")


def _summarise_buckets(members: DataFrame) -> DataFrame:
    """Compute each bucket's report count, time range and bounding sphere (``extent`` km around ``other_point``)."""
    centre = (
        expr(f"(min(point.{axis}) + max(point.{axis})) / 2").alias(axis)
        for axis in AXES
    )
    diagonal_squared = " + ".join(
        f"pow(max(point.{axis}) - min(point.{axis}), 2)" for axis in AXES
    )
    return materialize(
        members.groupBy("stop", "parent").agg(
            F.sum("weight").alias("total"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            struct(*centre).alias("other_point"),
            expr(
                f"sqrt({diagonal_squared}) / 2 + sign({diagonal_squared}) * {_TOLERANCE_KM!r}D"
            ).alias("extent"),
        )
    )


def _join_candidate_buckets(
    visitors: DataFrame,
    stops: DataFrame,
    radius_km: float,
    window: int,
    margin_km: float = 0,
) -> DataFrame:
    """Join probes to buckets that may hold a preceding report. Probes with a ``parent`` match only its children."""
    if "parent" in visitors.columns:
        candidates = salted_join(visitors, stops, ["parent"], many_to_many=True)
    else:
        buckets_by_block = stops.withColumn(
            "block", expr("explode(array(stop.block, stop.block + 1))")
        )
        candidates = pairs_within(
            visitors,
            buckets_by_block,
            radius_km,
            on=["block"],
            cube_radii=4,
            margin_km=margin_km,
        )
    return (
        candidates.withColumn("km", chord_between("point", "other_point"))
        .filter(expr("km - extent") <= arc_to_chord_km(radius_km))
        .filter(
            f"first < time AND last >= time - {window} AND NOT leader <=> stop.owner"
        )
        .select(*_PROBE_COLUMNS, "stop", "total", "first", "last", "km", "extent")
    )


def _count_reports_in_window(
    visits: DataFrame, interval_matches: DataFrame, members: DataFrame, window: int
) -> DataFrame:
    """Count, per probe-bucket match, the bucket's earliest (``head``) or latest (``tail``) reports in the window.

    ``interval_matches`` must include every match in ``visits`` whose bucket spans several timestamps.
    """
    fully_in_window = f"last < time AND first >= time - {window}"
    full_counts = visits.filter(fully_in_window).selectExpr(
        "*", "total AS head", "0L AS tail", "time - last AS gap"
    )

    # Interleave the remaining matches with the bucket's reports, ordered by their window boundary.
    boundaries = interval_matches.filter(f"NOT ({fully_in_window})")
    boundaries = boundaries.withColumn(
        "at", expr(f"if(block = stop.block, time, time - {window})")
    )
    # Leading with a hash lets the sort compare plain numbers rather than structs.
    bucket_window = Window.partitionBy(xxhash64("stop"), "stop").orderBy("at", "weight")
    preceding_frame = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_counts = (
        boundaries.unionByName(
            members.selectExpr("stop", "time AS at", "weight"), allowMissingColumns=True
        )
        .withColumn("earlier", F.sum("weight").over(preceding_frame))
        .withColumn(
            "latest", F.max(expr("if(weight > 0, at, NULL)")).over(preceding_frame)
        )
        .filter("leader IS NOT NULL")
        .selectExpr(
            "*",
            "if(block = stop.block, earlier, 0L) AS head",
            "if(block = stop.block, 0L, total - earlier) AS tail",
            "time - if(block = stop.block, latest, last) AS gap",
        )
    )
    columns = ["leader", "owner", "stop", "total", "head", "tail", "gap"]
    return full_counts.select(*columns).union(partial_counts.select(*columns))


def _add_up(visits: DataFrame) -> DataFrame:
    """Sum the bucket counts for each ``leader`` without double counting reports.

    Only a leader with several versions can match the same shared bucket more than once. Those matches
    then cover the union of the longest head and the longest tail.
    """
    dedup_bucket = expr(
        "if(owner IS NOT NULL AND stop.owner IS NULL, stop, NULL)"
    ).alias("revisited")
    subtotals = visits.groupBy(
        "leader", col("stop.owner").alias("source"), dedup_bucket
    ).agg(
        expr("sum(head + tail) AS added"),
        expr("least(max(total), max(head) + max(tail)) AS united"),
        F.min("gap").alias("gap"),
    )
    report_count = "CASE WHEN source IS NOT NULL THEN 1 WHEN revisited IS NOT NULL THEN united ELSE added END"
    return subtotals.groupBy("leader").agg(
        expr(f"sum({report_count}) AS forerunners"),
        F.min("gap").alias("min_gap_seconds"),
    )
