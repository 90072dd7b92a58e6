"""Link events of the same kind that are close in space and time and share at least two tokens.

Only enough links are produced to preserve the connected components. Events in sparse regions are
compared pairwise. In dense regions, such as a busy address, each pair of an event's tokens is used as a
blocking key instead: events with the same token pair, small grid cube and time block all match, so they
are linked to one representative (``leader``). Two such groups need only a single link. Their bounding boxes
or one candidate pair usually decide it; members are compared only when both checks are inconclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    floor,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from beatledger.functions import evaluate_once
from beatledger.functions.geo import AXES, chord_between, arc_to_chord_km, to_point
from beatledger.operators.joins import (
    HOT_KEY_ROWS,
    broadcast_or_salted_join,
    lookup_join,
    salted_join,
)
from beatledger.operators.proximity import (
    grid_cube_id,
    explode_nearby_cubes,
    pairs_within,
)
from beatledger.scratch import materialize, materialize_parquet
from beatledger.session import default_settings, get_parallelism

# A grid cube one radius wide is dense if it has more events of one kind than this in a time block.
CROWDED_EVENTS = 32

# Kind is also a join key, so cubes and time spans can afford to be these multiples of the radius and the window.
_CUBE_RADII = 6
_SPAN_WINDOWS = 4

# Target number of events per task when self-joining whole spans, small enough to join in memory.
_EVENTS_PER_TASK = 200_000

# Fraction of events sampled to detect dense spans. Affects only the linking strategy, never the result.
_SAMPLE_FRACTION = 0.1

# Lets a join reuse a partitioning on a subset of its keys instead of shuffling again.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def spanning_links(
    events: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    """Return id pairs with the same connected components as the full set of links between events.

    ``events`` must have non-null ``id``, ``kind``, ``lat``, ``lon``, ``time`` in seconds and ``tokens``, a
    sorted array of distinct strings. Two events are linked if they have the same kind, share two or more
    tokens, and are within the radius and the window of each other.
    """
    events = events.filter(size("tokens") >= 2).withColumn(
        "block", floor(col("time") / window_seconds)
    )
    events = materialize(events.withColumn("point", to_point()))
    cube_sql = ", ".join(
        f"floor(point.{axis} / {radius_km!r}D) AS {axis}" for axis in AXES
    )
    events = events.withColumn("bucket", expr(f"struct(kind, block, {cube_sql})"))
    dense_buckets = materialize(
        events.groupBy("bucket").count().filter(col("count") > CROWDED_EVENTS)
    )
    if dense_buckets.isEmpty():
        return _links_by_pairs(events, radius_km, window_seconds)

    # A link with one endpoint in a dense bucket has its other endpoint in the same or an adjacent bucket.
    adjacent = dense_buckets.select("bucket.*", col("bucket").alias("centre"))
    for dimension in ("block", *AXES):
        adjacent = adjacent.withColumn(
            dimension, explode(sequence(col(dimension) - 1, col(dimension) + 1))
        )
    bucket = struct("kind", "block", *AXES)
    adjacent = adjacent.groupBy(bucket.alias("bucket")).agg(
        bool_or(bucket == col("centre")).alias("crowded")
    )
    events = materialize(lookup_join(events, adjacent, ["bucket"]).drop("bucket"))
    sparse_links = _links_by_pairs(
        events.filter("crowded IS NOT TRUE"), radius_km, window_seconds
    )
    return sparse_links.union(
        _links_by_representatives(
            events.filter("crowded IS NOT NULL"), radius_km, window_seconds
        )
    )


def link_compatible_events(
    events: DataFrame,
    match_cols: list[str],
    condition: Column,
    radius_km: float,
    window_seconds: int,
) -> DataFrame:
    """Like :func:`spanning_links`, but link events of the same kind whose ``match_cols`` satisfy ``condition``.

    The condition refers to the second event's columns with the prefix ``other_``, and must hold for equal values.
    Events are shuffled once, by kind and time span, and joined within each partition. Only spans too large or too
    dense for that are aggregated and partitioned by location. ``events`` should be a scan or materialized.
    """
    if radius_km <= 0:
        raise ValueError("The radius must be positive.")
    span_size = window_seconds * _SPAN_WINDOWS
    spans = expr(
        f"explode(sequence(floor(time / {span_size}), floor((time + {window_seconds}) / {span_size})))"
    )
    span_events = events.withColumn("span", spans)
    links = []
    dense_spans = _find_dense_spans(span_events, radius_km)
    if not dense_spans.isEmpty():
        dense_events = materialize_parquet(
            broadcast_or_salted_join(
                span_events, dense_spans, ["kind", "span"], "left_semi"
            ).drop("span")
        )
        links.append(
            _link_dense_events(
                dense_events, match_cols, condition, radius_km, window_seconds
            )
        )
        span_events = broadcast_or_salted_join(
            span_events, dense_spans, ["kind", "span"], "left_anti"
        )
    num_partitions = max(
        get_parallelism(events.sparkSession), events.count() // _EVENTS_PER_TASK
    )
    pairs = _copartitioned_pairs(
        span_events.repartition(num_partitions, "kind", "span"),
        radius_km,
        window_seconds,
    )
    with default_settings(events.sparkSession, _COPARTITIONED_JOIN_CONF):
        return reduce(
            DataFrame.union,
            links,
            materialize_parquet(pairs.filter(condition).select("id", "other_id")),
        )


def _find_dense_spans(span_events: DataFrame, radius_km: float) -> DataFrame:
    """Return each ``kind`` and ``span`` with very many events, or whose average event shares a cube with many others."""
    sampled = span_events.sample(_SAMPLE_FRACTION, seed=1).withColumn(
        "point", to_point()
    )
    cubes = sampled.groupBy(
        "kind", "span", grid_cube_id("point", _CUBE_RADII * radius_km)
    ).count()
    stats = cubes.groupBy("kind", "span").agg(
        expr("sum(count) AS seen"), expr("sum(count * (count - 1)) AS pairs")
    )
    is_large = col("seen") > HOT_KEY_ROWS * _SAMPLE_FRACTION
    is_dense = col("pairs") > col("seen") * CROWDED_EVENTS * _SAMPLE_FRACTION
    return materialize_parquet(stats.filter(is_large | is_dense).select("kind", "span"))


def _copartitioned_pairs(
    span_events: DataFrame, radius_km: float, window: int
) -> DataFrame:
    """Pair events of the same kind and span within the radius and window. The ``other_`` event is never later."""
    chord_km = arc_to_chord_km(radius_km)
    join_keys = ["kind", "span"]
    points = span_events.withColumn("point", evaluate_once(to_point())).drop(
        "lat", "lon"
    )
    later = points.withColumn("cube", grid_cube_id("point", _CUBE_RADII * chord_km))
    earlier = points.toDF(
        *(name if name in join_keys else f"other_{name}" for name in points.columns)
    )
    earlier = explode_nearby_cubes(
        earlier, "other_point", chord_km, _CUBE_RADII * chord_km, "cube"
    )
    # Referencing both times prevents predicate pushdown, so both sides of the join reuse the same shuffle.
    in_span = f"greatest(time, other_time) >= span * {window * _SPAN_WINDOWS}"
    pairs = later.hint("shuffle_hash").join(earlier, ["cube", *join_keys])
    pairs = pairs.filter(
        f"id != other_id AND time >= other_time AND time <= other_time + {window} AND {in_span}"
    )
    return pairs.filter(chord_between("point", "other_point") <= chord_km)


def _link_dense_events(
    events: DataFrame,
    match_cols: list[str],
    condition: Column,
    radius_km: float,
    window_seconds: int,
) -> DataFrame:
    """Link events in dense spans, first grouping those that differ only in id and time within a block."""
    intervals = events.selectExpr(
        "*", f"floor(time / {window_seconds}) AS block", "time AS first", "time AS last"
    )
    groups, member_links = _tie_to_leaders(
        intervals, ["kind", "lat", "lon", "block", *match_cols]
    )
    points = groups.select(
        "id", "kind", to_point().alias("point"), "first", "last", *match_cols
    )
    return member_links.union(
        _nearby_pairs(points, radius_km, window_seconds)
        .filter(condition)
        .select("id", "other_id")
    )


def _nearby_pairs(
    rows: DataFrame, radius_km: float, window: int, margin_km: float = 0
) -> DataFrame:
    """Pair each row with the ``other_`` rows of the same kind that are within range and start no later than it.

    Each row covers the interval ``first`` to ``last``; the other row may end at most one window before it starts.
    """
    span_size = window * _SPAN_WINDOWS
    later = rows.withColumn("span", floor(col("first") / span_size))
    earlier = rows.select(
        "kind",
        expr(
            f"explode(sequence(floor(first / {span_size}), floor((last + {window}) / {span_size})))"
        ).alias("span"),
        *(col(name).alias(f"other_{name}") for name in rows.columns if name != "kind"),
    )
    cube_radii = 2 if margin_km else _CUBE_RADII
    pairs = pairs_within(
        later,
        earlier,
        radius_km,
        on=["kind", "span"],
        cube_radii=cube_radii,
        margin_km=margin_km,
    )
    return pairs.filter(
        f"id != other_id AND first BETWEEN other_first AND other_last + {window}"
    )


def _links_by_pairs(events: DataFrame, radius_km: float, window: int) -> DataFrame:
    intervals = events.selectExpr(
        "id", "kind", "point", "tokens", "time AS first", "time AS last"
    )
    pairs = _nearby_pairs(intervals, radius_km, window)
    return pairs.filter("size(array_intersect(tokens, other_tokens)) >= 2").select(
        "id", "other_id"
    )


def _links_by_representatives(
    events: DataFrame, radius_km: float, window: int
) -> DataFrame:
    # Deduplicate events that differ only in id and time within a block before exploding their token pairs.
    group_cols = ["lat", "lon", "block"]
    intervals = events.selectExpr(
        "id", "kind", "tokens", *group_cols, "time AS first", "time AS last"
    )
    groups, member_links = _tie_to_leaders(intervals, ["kind", "tokens", *group_cols])
    token_pairs = (
        groups.select("*", posexplode("tokens").alias("index", "token"))
        .withColumn("second", expr("explode(slice(tokens, index + 2, size(tokens)))"))
        .select(
            "id",
            xxhash64("kind", "token", "second").alias("kind"),
            *group_cols,
            "first",
            "last",
        )
    )
    return member_links.union(
        _links_by_cubes(
            token_pairs.withColumn("point", to_point()).drop("lat", "lon"),
            radius_km,
            window,
        )
    )


def _links_by_cubes(rows: DataFrame, radius_km: float, window: int) -> DataFrame:
    """Return links that connect all rows of the same kind within the radius and the window of one another."""
    chord_km = arc_to_chord_km(radius_km)
    # The diagonal of these cubes is just under the search radius.
    members = materialize(
        rows.withColumn(
            "group", xxhash64("kind", "block", grid_cube_id("point", 0.57 * chord_km))
        )
    )
    bbox_aggs = (
        f"{bound}(point.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in AXES
    )
    summary_aggs = [
        "min(id) AS id",
        "min(first) AS first",
        "max(last) AS last",
        *bbox_aggs,
    ]
    endpoint_aggs = [
        "min_by(point, first) AS point",
        "max_by(point, last) AS last_point",
    ]
    groups = materialize(
        members.groupBy("group", "kind").agg(*map(expr, summary_aggs + endpoint_aggs))
    )
    member_links = broadcast_or_salted_join(
        members.select("group", "id"),
        groups.selectExpr("group", "id AS other_id"),
        ["group"],
    )

    def is_near_other_bbox(min_prefix: str, max_prefix: str) -> str:
        gaps = (
            f"pow(greatest({min_prefix}{a} - other_max_{a}, other_min_{a} - {max_prefix}{a}, 0D), 2)"
            for a in AXES
        )
        return f"sqrt({' + '.join(gaps)}) <= {chord_km!r}D"

    # Test one candidate pair first: the two events that are closest in time.
    pairs = _nearby_pairs(groups, radius_km, window, 2 * chord_km).filter(
        is_near_other_bbox("min_", "max_")
    )
    pairs = materialize(
        pairs.withColumn(
            "linked", chord_between("point", "other_last_point") <= chord_km
        )
    )
    member_cols = ["group", "id", "point", "first", "last"]
    bboxes = pairs.filter("NOT linked").select(
        "group", "other_group", pairs.colRegex("`other_(min|max)_.`")
    )
    candidates = salted_join(members.select(*member_cols), bboxes, ["group"]).filter(
        is_near_other_bbox("point.", "point.")
    )
    other_members = members.select(
        *(col(name).alias(f"other_{name}") for name in member_cols)
    )
    pairwise_links = salted_join(
        materialize(candidates), other_members, ["other_group"], many_to_many=True
    ).filter(
        (chord_between("point", "other_point") <= chord_km)
        & (col("first") <= col("other_last") + window)
    )
    links = (
        df.select("id", "other_id")
        for df in (member_links, pairs.filter("linked"), pairwise_links)
    )
    return reduce(DataFrame.union, links)


def _tie_to_leaders(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Return one representative per group, with its smallest id and full time range, and the members' links to it."""
    groups = materialize(
        rows.groupBy(*keys).agg(
            F.min("id").alias("leader"),
            F.max("id").alias("last_id"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    members = broadcast_or_salted_join(
        rows.select("id", *keys),
        groups.filter("leader < last_id").select(*keys, "leader"),
        keys,
    )
    return groups.selectExpr("leader AS id", *keys, "first", "last"), members.select(
        "id", "leader"
    )
