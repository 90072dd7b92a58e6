"""Test that nearest and second-nearest site lookups are consistent for small and large site tables."""

from __future__ import annotations

import random

import pytest

from beatledger.operators import nearest, site_tree
from beatledger.sources.tables import create_local_df
from tests.brute_force import distance_km
from tests.comparing import assert_same_rows

SITE_SCHEMA = "site string, site_lat double, site_lon double"


@pytest.mark.parametrize("inline_sites", [1, 48])
def test_nearest_uses_exact_distance_and_breaks_ties_by_name(
    spark, monkeypatch, inline_sites
):
    monkeypatch.setattr(nearest, "INLINE_SITES", inline_sites)
    sites = [
        ("A", 34.0000005, -118.0),
        ("B", 34.0, -118.0),
        ("D", 35.0, -118.25),
        ("C", 35.0, -117.75),
    ]
    positions_df = create_local_df(
        spark, [(34.0, -118.0), (35.0, -118.0)], "lat double, lon double"
    )
    result_df = nearest.Sites(create_local_df(spark, sites, SITE_SCHEMA)).nearest(
        positions_df
    )
    assert_same_rows(result_df.select("lat", "site"), [(34.0, "B"), (35.0, "C")])


def test_two_nearest_returns_two_rows_per_position_for_large_site_table(spark):
    rng = random.Random(5)
    coords = [(rng.uniform(33, 35), rng.uniform(-119, -117)) for _ in range(1_060)]
    positions = coords[:60]
    sites = [(f"{lat:.0f} {lon:.1f}", lat, lon) for lat, lon in coords[60:]]
    expected = []
    for position in positions:
        names = dict.fromkeys(
            site[0]
            for site in sorted(
                sites, key=lambda site: distance_km(*position, *site[1:])
            )
        )
        expected += [(*position, name) for name in list(names)[:2]]
    result_df = nearest.Sites(create_local_df(spark, sites, SITE_SCHEMA)).two_nearest(
        create_local_df(spark, positions, "lat double, lon double")
    )
    assert_same_rows(result_df.drop("distance_km"), expected)


def test_few_positions_need_tree_traversal_when_sites_cannot_be_broadcast(
    spark, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    frontier_dfs = []

    def spy_open_cubes(frontier_df, *args, open_cubes=site_tree._open_cubes):
        frontier_dfs.append(frontier_df)
        return open_cubes(frontier_df, *args)

    monkeypatch.setattr(site_tree, "_open_cubes", spy_open_cubes)
    rng = random.Random(6)

    def sample_positions(count, span_degrees):
        return [
            (34 + rng.uniform(0, span_degrees), -118 + rng.uniform(0, span_degrees))
            for _ in range(count)
        ]

    sites = [
        (f"{i:04d}", *position)
        for i, position in enumerate(
            sample_positions(1_500, 0.1) + sample_positions(300, 0.001)
        )
    ]
    sites += [
        ("west", 34.0625, -117.9375 - 2**-14),
        ("east", 34.0625, -117.9375 + 2**-14),
    ]
    positions = [
        *sample_positions(300, 0.1),
        *sample_positions(10, 0.001),
        (34.15, -118.0),
        (40.0, -118.0),
    ]
    nearest_rows = [
        (
            *position,
            *min((distance_km(*position, lat, lon), name) for name, lat, lon in sites),
        )
        for position in positions
    ]
    midpoint = (34.0625, -117.9375)
    nearest_rows.append((*midpoint, distance_km(*midpoint, *sites[-1][1:]), "east"))
    positions_df = create_local_df(
        spark, [*positions, midpoint], "lat double, lon double"
    )
    result_df = site_tree.search_site_tree(
        positions_df, create_local_df(spark, sites, SITE_SCHEMA), 10.0
    )
    assert_same_rows(result_df, [row for row in nearest_rows if row[2] <= 10])
    assert 10 < frontier_dfs[0].count() < len(positions) / 5
