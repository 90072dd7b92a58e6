"""Test that sketches and samples stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from beatledger.plans.quality.audits import stratified_incident_sample
from beatledger.plans.quality.sketches import (
    approx_distinct_counts,
    approx_repeat_locations,
)
from beatledger.plans.stations.coverage import approx_distance_quantiles
from tests import brute_force
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import write_tables


@pytest.fixture(params=["awkward", "city"])
def town(request) -> tuple:
    """Return a dataset's directory and its incident and station tables as Python rows."""
    data_dir = request.getfixturevalue(request.param)
    table_names = ("incidents_2010s", "incidents_2020s", "stations")
    return data_dir, {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in table_names
    }


def test_distinct_counts_are_within_five_percent(spark, town):
    data_dir, tables = town
    reports = defaultdict(set)
    addresses = defaultdict(set)
    for row in brute_force.incident_rows(tables):
        reported_at = brute_force.report_time(row["date_rptd"])
        address = (row["lat"], row["lon"])
        area = row["area_name"]
        year = reported_at and reported_at.year
        for key in (
            ("area_year", area, year),
            ("area", area, None),
            ("all", None, None),
        ):
            reports[key].add(row["dr_no"])
            addresses[key].add(
                address
                if brute_force.is_finite(*address) and address != (0, 0)
                else None
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_distinct_counts(spark, data_dir))
    }
    assert actual.keys() == reports.keys()
    for key, estimates in actual.items():
        assert estimates == pytest.approx(
            (len(reports[key] - {None}), len(addresses[key] - {None})), rel=0.05, abs=3
        )


def assert_heavy_hitters(
    actual: list[tuple], positions: list[tuple], one_in: int
) -> None:
    counts = Counter(positions)
    threshold = len(positions) / one_in
    assert {address for address, count in counts.items() if count >= threshold} <= {
        row[:2] for row in actual
    }
    for lat, lon, estimate, located_rows in actual:
        assert located_rows == len(positions)
        assert counts[lat, lon] >= threshold / 2
        assert abs(estimate - counts[lat, lon]) <= threshold / 4


@pytest.mark.parametrize("one_in", [1_000, 200])
def test_finds_all_heavy_hitters_and_excludes_infrequent_addresses(
    spark, town, as_if_huge, one_in
):
    data_dir, tables = town
    actual = collect_tuples(approx_repeat_locations(spark, data_dir, one_in=one_in))
    assert actual
    assert_heavy_hitters(actual, brute_force.incident_positions(tables), one_in)


def test_sketches_handle_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert approx_repeat_locations(spark, data_dir).collect() == []
    assert collect_tuples(approx_distinct_counts(spark, data_dir)) == [
        ("all", None, None, 0, 0)
    ]


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, town):
    data_dir, tables = town
    stations = [
        tuple(row.values())
        for row in tables["stations"]
        if brute_force.is_finite(row["y"], row["x"])
    ]
    distances = defaultdict(list)
    for position, count in Counter(brute_force.incident_positions(tables)).items():
        km, name = min(
            (brute_force.distance_km(*position, y, x), division or "")
            for division, y, x in stations
        )
        distances[name or None] += [km] * count
    actual = collect_tuples(approx_distance_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(kms) for name, kms in distances.items()
    }
    for name, count, *estimates in actual:
        sorted_distances = sorted(distances[name])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                sorted_distances[min_rank - 1] - 1e-6
                <= estimate
                <= sorted_distances[max_rank - 1] + 1e-6
            )


def test_stratified_sample_is_deterministic_and_weights_estimate_totals(
    spark, town, tmp_path
):
    data_dir, tables = town
    rows = [
        row for row in brute_force.incident_rows(tables) if row["dr_no"] is not None
    ]
    areas_by_report = defaultdict(set)
    for row in rows:
        areas_by_report[row["dr_no"]].add(row["area"])
    stratum_by_report = {
        dr_no: min(areas - {None}, default=None)
        for dr_no, areas in areas_by_report.items()
    }

    sample = collect_tuples(stratified_incident_sample(spark, data_dir))
    assert all(area == stratum_by_report[dr_no] for dr_no, area, _ in sample)
    assert Counter(row[1] for row in sample) == {
        area: min(n, 100) for area, n in Counter(stratum_by_report.values()).items()
    }
    assert sum(row[2] for row in sample) == pytest.approx(len(stratum_by_report))
    open_cases = {row["dr_no"] for row in rows if row["status"] in ("IC", "CC")}
    estimate = sum(weight for dr_no, _, weight in sample if dr_no in open_cases)
    assert abs(estimate - len(open_cases)) <= 2.5 * math.hypot(
        *(row[2] for row in sample)
    )

    assert_same_rows(
        stratified_incident_sample(
            spark, write_tables(tmp_path, incidents_2020s=rows[::-1])
        ),
        sample,
    )
    assert set(
        collect_tuples(stratified_incident_sample(spark, data_dir, seed=43))
    ) != set(sample)
