"""Compare the iterative station siting jobs with pure-Python reference implementations."""

from __future__ import annotations

import math
from statistics import fmean

from beatledger.plans.stations.siting import new_station_sites, station_relocation
from tests.brute_force import distance_km, incident_positions, station_positions
from tests.comparing import assert_same_rows
from tests.made_up import write_tables


def reference_relocate_sites(
    tables: dict[str, list[dict]], iterations: int
) -> list[tuple]:
    sites = station_positions(tables)
    points = [
        point
        for point in incident_positions(tables)
        if any(distance_km(*point, *site) <= 50 for site in sites)
    ]

    def assign_clusters() -> list[list[tuple]]:
        assignments = [
            min(range(len(sites)), key=lambda index: distance_km(*point, *sites[index]))
            for point in points
        ]
        return [
            [
                point
                for point, site_index in zip(points, assignments)
                if site_index == index
            ]
            for index in range(len(sites))
        ]

    for _ in range(iterations):
        sites = [
            tuple(map(fmean, zip(*cluster))) or site
            for site, cluster in zip(sites, assign_clusters())
        ]
    return [
        (
            site_no,
            *site,
            len(cluster),
            fmean(distance_km(*point, *site) for point in cluster) if cluster else None,
        )
        for site_no, (site, cluster) in enumerate(
            zip(sites, assign_clusters()), start=1
        )
    ]


def test_relocation_matches_reference(spark, awkward, awkward_rows):
    assert_same_rows(
        station_relocation(spark, awkward), reference_relocate_sites(awkward_rows, 10)
    )


def test_relocation_matches_reference_for_large_station_table(
    spark, awkward, awkward_rows, as_if_huge
):
    assert_same_rows(
        station_relocation(spark, awkward, iterations=1),
        reference_relocate_sites(awkward_rows, 1),
    )


def test_new_sites_match_greedy_max_coverage(spark, awkward, awkward_rows):
    points = incident_positions(awkward_rows)
    cells = sorted(
        {(math.floor(lat * 100), math.floor(lon * 100)) for lat, lon in points}
    )

    def find_covered_points(lat: float, lon: float) -> set[int]:
        return {
            index
            for index, point in enumerate(points)
            if distance_km(*point, lat, lon) <= 2
        }

    covered = set().union(
        *(find_covered_points(*station) for station in station_positions(awkward_rows))
    )
    coverage_by_cell = {
        (y, x): find_covered_points((y + 0.5) / 100, (x + 0.5) / 100) for y, x in cells
    }
    expected = []
    for rank in range(1, 6):
        best_cell = max(cells, key=lambda cell: len(coverage_by_cell[cell] - covered))
        expected.append((rank, *best_cell, len(coverage_by_cell[best_cell] - covered)))
        covered |= coverage_by_cell[best_cell]
    assert_same_rows(new_station_sites(spark, awkward), expected)


def test_site_selection_stops_at_full_coverage_without_existing_stations(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=[
            {"lat": 34.001, "lon": -118.001},
            {"lat": 34.011, "lon": -118.001},
        ],
    )
    assert_same_rows(new_station_sites(spark, data_dir), [(1, 3400, -11801, 2)])
