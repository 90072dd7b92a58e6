"""Test balanced districts against hand-computed results and a brute-force search over all assignments."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from beatledger.operators.transport import solve_min_cost_flow
from beatledger.plans.stations.districts import balanced_station_districts
from tests.brute_force import distance_km, incident_positions, is_finite
from tests.comparing import assert_same_rows
from tests.made_up import write_tables

STATIONS = [
    {"division": "SOUTH", "y": 34.0, "x": -118.0},
    {"division": "NORTH", "y": 34.1, "x": -118.0},
]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    costs = rng.integers(0, 6, (4, 3)) + np.arange(3.0)
    counts = rng.integers(1, 3, 4)
    capacity = math.ceil(counts.sum() / 3)
    unit_sources = np.repeat(np.arange(4), counts)
    feasible = (
        assignment
        for assignment in product(range(3), repeat=len(unit_sources))
        if max(Counter(assignment).values()) <= capacity
    )
    min_cost = min(costs[unit_sources, assignment].sum() for assignment in feasible)
    flow, prices = solve_min_cost_flow(costs, counts, capacity)
    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == counts).all()
        and flow.sum(axis=0).max() <= capacity
    )
    assert (
        (flow * costs).sum()
        == min_cost
        == counts @ (costs + prices).min(axis=1) - capacity * prices.sum()
    )


def test_districts_are_complete_balanced_and_near_optimal(spark, awkward, awkward_rows):
    sites_by_division = {}
    for row in awkward_rows["stations"]:
        if row["division"] is not None and is_finite(row["y"], row["x"]):
            sites_by_division.setdefault(row["division"], []).append(
                (row["y"], row["x"])
            )

    def compute_distances(address):
        return {
            name: min(distance_km(*address, *site) for site in sites)
            for name, sites in sites_by_division.items()
        }

    eligible_counts = Counter(
        address
        for address in incident_positions(awkward_rows)
        if min(compute_distances(address).values()) <= 50
    )
    capacity = -(-6 * eligible_counts.total() // (5 * len(sites_by_division)))
    costs = np.array(
        [list(compute_distances(address).values()) for address in eligible_counts]
    )
    optimal_flow, _ = solve_min_cost_flow(
        costs, np.array(list(eligible_counts.values())), capacity
    )

    assignments = balanced_station_districts(spark, awkward).collect()
    by_address, by_division = Counter(), Counter()
    for lat, lon, division, incidents, km in assignments:
        assert incidents > 0 and km == pytest.approx(
            compute_distances((lat, lon))[division], abs=1e-6
        )
        by_address[lat, lon] += incidents
        by_division[division] += incidents
    assert len({assignment[:3] for assignment in assignments}) == len(assignments)
    assert by_address == eligible_counts and max(by_division.values()) <= capacity
    assert (
        sum(assignment.incidents * assignment.distance_km for assignment in assignments)
        <= 1.015 * (optimal_flow * costs).sum()
    )


def test_high_volume_address_is_split_across_districts(spark, tmp_path):
    rows = [
        {"lat": lat, "lon": -118.0} for lat in [34.0] * 3 + [34.04] * 7 + [40.0, None]
    ]
    data_dir = write_tables(tmp_path, incidents_2010s=rows, stations=STATIONS)
    expected = [
        (34.0, -118.0, "SOUTH", 3, 0.0),
        (34.04, -118.0, "SOUTH", 3, distance_km(34.04, -118, 34, -118)),
        (34.04, -118.0, "NORTH", 4, distance_km(34.04, -118, 34.1, -118)),
    ]
    assert_same_rows(balanced_station_districts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "tables",
    [{"stations": STATIONS}, {"incidents_2010s": [{"lat": 34.0, "lon": -118.0}]}],
)
def test_no_districts_without_incidents_or_stations(spark, tmp_path, tables):
    assert (
        balanced_station_districts(spark, write_tables(tmp_path, **tables)).collect()
        == []
    )
