"""Compare the reusable operators with brute-force implementations on adversarial inputs."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from beatledger.functions.geo import to_point
from beatledger.operators import density
from beatledger.operators.components import connected_components
from beatledger.operators.joins import fits_broadcast, hot_key_pieces, salted_join
from beatledger.operators.nearest import Sites
from beatledger.operators.ordering import carry_forward, number_rows
from beatledger.operators.proximity import pairs_within
from beatledger.operators.quantiles import exact_median
from beatledger.operators.similarity import best_matches
from beatledger.operators.site_tree import search_site_tree
from beatledger.sources.tables import create_local_df
from tests import brute_force
from tests.brute_force import distance_km
from tests.comparing import assert_same_rows, collect_tuples

SITE_SCHEMA = "site string, site_lat double, site_lon double"


def random_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Sample positions from a dense cluster, a town-sized area, the antimeridian, a pole and the whole globe."""
    samplers = [
        lambda: (rng.gauss(34, 1e-5), rng.gauss(-118, 1e-5)),
        lambda: (rng.gauss(34, 0.02), rng.gauss(-118, 0.02)),
        lambda: (rng.gauss(0, 0.01), (rng.gauss(180, 0.01) + 180) % 360 - 180),
        lambda: (90 - rng.random() / 50, rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    left_df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 2 AS a"
    )
    right_df = spark.range(300).selectExpr("nullif(id div 2, 0) AS key", "id AS b")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how),
        collect_tuples(left_df.join(right_df, "key", how)),
    )


def test_many_to_many_hot_key_is_spread_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(0, 400, numPartitions=8).selectExpr("7 AS key")
    joined_df = salted_join(skewed_df, skewed_df, ["key"], many_to_many=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_uniform_keys_are_not_salted(spark):
    assert hot_key_pieces(spark.range(1_000), ["id"], hot_rows=10) is None


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="full"):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(df, df.selectExpr("int(id) AS id"), ["id"])


def test_broadcasts_are_limited_by_bytes_not_rows(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10KB")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(100), copies=8)
    assert not fits_broadcast(
        spark.range(2).selectExpr("struct(array(repeat('x', 6000))) AS nested")
    )


def test_number_rows_handles_skewed_sort_key(spark):
    df = spark.range(0, 3_000, numPartitions=12).selectExpr(
        "if(id % 5 < 4, 500, nullif(id, 4)) AS value"
    )
    numbered_df = number_rows(df, [desc("value")], "place")
    values = sorted(
        (row.value for row in df.collect()), key=lambda value: -(value or -1)
    )
    assert collect_tuples(numbered_df) == list(enumerate(values, start=1))
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_500
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_carry_forward_crosses_day_boundaries_for_hot_keys(spark, backwards):
    rng = random.Random(3)
    times = [
        datetime(2020, 3, 1) + timedelta(hours=hour)
        for hour in rng.sample(range(900), 200)
    ]
    rows = [
        (rng.choice([1, 1, 2, None]), time, rng.choice([None] * 8 + [index]))
        for index, time in enumerate(times)
    ]
    expected, last_non_null = [], {}
    for key, time, value in sorted(rows, key=lambda row: row[1], reverse=backwards):
        expected.append((key, time, value, last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    df = spark.createDataFrame(rows, "key int, time timestamp_ntz, value int")
    is_hot_key = expr("key IS DISTINCT FROM 2")
    result_df = carry_forward(
        df, "key", "time", {"before": col("value")}, hot=is_hot_key, backwards=backwards
    )
    assert_same_rows(result_df, expected)


def test_medians_are_exact_within_and_between_buckets(spark):
    rng = random.Random(4)
    groups = {
        None: [1.0, 250.0],
        "one": [-3.5],
        "same": [2.0] * 6,
        "close": [0.1, 0.2, 0.3, 0.4],
    }
    groups["on a bucket's edge"] = [1.0, 9.9, 10.0, 10.0]
    groups |= {
        f"random {size}": [rng.uniform(-40, 40) for _ in range(size)]
        for size in (99, 100)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = exact_median(
        create_local_df(spark, rows, "name string, value double"), ["name"], "value", 10
    )
    assert_same_rows(
        result_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_connected_components_handles_path_star_and_sparse_graphs(spark, as_if_huge):
    rng = random.Random(5)
    edges = list(itertools.pairwise(range(1_000))) + list(
        itertools.pairwise(rng.sample(range(2_000, 3_000), 1_000))
    )
    edges += [(9_999, leaf) for leaf in range(5_000, 6_200)] + [
        (-(2**63), 2**63 - 1),
        (8_000, 8_000),
    ]
    edges += [
        (rng.randrange(10**12, 10**12 + 600), rng.randrange(10**12, 10**12 + 600))
        for _ in range(300)
    ]
    result_df = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert_same_rows(result_df, brute_force.components(edges).items())


@pytest.mark.parametrize("radius_km", [0.5, 3_000])
def test_pairs_within_radius_match_brute_force_worldwide(spark, radius_km):
    rng = random.Random(6)
    left, right = (
        [
            (index, *position)
            for index, position in enumerate(random_positions(rng, 150))
        ]
        for _ in range(2)
    )
    pairs_df = pairs_within(
        create_local_df(spark, left, "a int, lat double, lon double").select(
            "a", to_point().alias("point")
        ),
        create_local_df(spark, right, "b int, lat double, lon double").select(
            "b", to_point().alias("other_point")
        ),
        radius_km,
    )
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if distance_km(*a[1:], *b[1:]) <= radius_km
    ]
    assert_same_rows(pairs_df.select("a", "b"), expected)


@pytest.mark.parametrize("max_km", [None, 2.0])
def test_site_tree_finds_nearest_site_under_spatial_skew(spark, max_km):
    rng = random.Random(7)
    sites = [
        (f"{index:04d}", *position)
        for index, position in enumerate(random_positions(rng, 700))
    ]
    sites += [("twin of " + name, lat, lon) for name, lat, lon in sites[:50]]
    positions = random_positions(rng, 300)
    nearest_rows = [
        (
            *position,
            *min((distance_km(*position, lat, lon), name) for name, lat, lon in sites),
        )
        for position in positions
    ]
    positions_df = create_local_df(spark, positions, "lat double, lon double")
    result_df = search_site_tree(
        positions_df, create_local_df(spark, sites, SITE_SCHEMA), max_km
    )
    assert_same_rows(
        result_df, [row for row in nearest_rows if max_km is None or row[2] <= max_km]
    )


@pytest.mark.parametrize("names", [("EAST", "WEST"), ("WEST", "EAST"), ("EAST", None)])
def test_nearest_breaks_distance_ties_by_name(spark, names):
    sites = Sites(
        create_local_df(
            spark,
            [(names[0], 34.0, -118.25), (names[1], 34.0, -118.75), ("A", 50, 50)],
            SITE_SCHEMA,
        )
    )
    equidistant_df = create_local_df(
        spark, [(lat / 8, -118.5) for lat in range(260, 290)], "lat double, lon double"
    )
    assert {row.site for row in sites.nearest(equidistant_df).collect()} == {
        None if None in names else "EAST"
    }


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_best_matches_across_jaccard_thresholds(spark, threshold):
    rng = random.Random(8)
    vocabulary = "abcdefghijklmnopqrstuvwxyz0123456789"

    def sample_tokens() -> list[str]:
        size = rng.choice([1, 3, 8, 9, 10, 11, 18, 20, 33])
        return sorted(rng.sample(vocabulary[: size + 2], size))

    token_sets = [
        (rng.randrange(150), rng.randrange(2), rng.random() < 0.5, sample_tokens())
        for _ in range(250)
    ]
    best_by_query = {}
    for (a, group, is_query, tokens), (
        b,
        other_group,
        other_is_query,
        other_tokens,
    ) in itertools.product(token_sets, token_sets):
        similarity = Fraction(
            len({*tokens} & {*other_tokens}), len({*tokens, *other_tokens})
        )
        if (
            is_query
            and not other_is_query
            and group == other_group
            and a != b
            and similarity >= threshold
        ):
            best_by_query[a] = max(best_by_query.get(a, (0, 0)), (similarity, -b))
    sets_df = create_local_df(
        spark,
        token_sets,
        "id bigint, group int, is_query boolean, tokens array<string>",
    )
    assert_same_rows(
        best_matches(sets_df, threshold),
        [(a, -b, float(score)) for a, (score, b) in best_by_query.items()],
    )


@pytest.mark.parametrize("sparse_occupancy", [0, 1_000], ids=["by cubes", "by pairs"])
def test_density_clusters_match_dbscan_with_narrow_links_and_shared_border_points(
    spark, monkeypatch, sparse_occupancy
):
    monkeypatch.setattr(density, "SPARSE_OCCUPANCY", sparse_occupancy)
    rng = random.Random(9)
    weights = Counter(
        (rng.uniform(34, 34.035), rng.uniform(-118.04, -118)) for _ in range(600)
    )
    weights.update(rng.choices(list(weights), k=200))
    neighbours = {
        a: [b for b in sorted(weights) if distance_km(*a, *b) <= 0.2] for a in weights
    }
    core_points = sorted(
        a for a in weights if sum(weights[b] for b in neighbours[a]) >= 9
    )
    core_ids = {core: index for index, core in enumerate(core_points)}
    components = brute_force.components(
        [
            (core_ids[a], core_ids[b])
            for a in core_points
            for b in neighbours[a]
            if b in core_ids
        ]
    )
    component_by_core = {
        core: components.get(index, index) for core, index in core_ids.items()
    }
    cluster_ids = {
        component: rank
        for rank, component in enumerate(
            sorted(set(component_by_core.values())), start=1
        )
    }
    expected = [
        (
            *a,
            weight,
            a in core_ids,
            next(
                (
                    cluster_ids[component_by_core[b]]
                    for b in neighbours[a]
                    if b in core_ids
                ),
                None,
            ),
        )
        for a, weight in weights.items()
    ]
    assert len(cluster_ids) > 5
    points_df = create_local_df(
        spark,
        [(*a, weight) for a, weight in weights.items()],
        "lat double, lon double, weight bigint",
    )
    assert_same_rows(density.density_clusters(points_df, 0.2, 9), expected)
