"""Test spatiotemporal report linkage against hand-computed boundary cases and brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from beatledger.operators import forerunners, linkage
from beatledger.operators.linkage import spanning_links
from beatledger.plans.hotspots.repeats import crime_series, near_repeat_incidents
from beatledger.plans.quality.refiled import refiled_report_audit
from beatledger.sources.tables import create_local_df
from tests.brute_force import components, distance_km, report_time
from tests.comparing import assert_same_rows
from tests.made_up import format_report_date, write_tables

SECONDS_PER_DAY = 86_400


def make_report(dr_no, offset_seconds=0, offset_metres=0.0, **overrides):
    report_date = format_report_date(
        datetime(2020, 3, 1) + timedelta(seconds=offset_seconds)
    )
    position = {"lat": 34 + offset_metres / 111_195, "lon": -118.0}
    return {
        "dr_no": dr_no,
        "date_rptd": report_date,
        "crm_cd_desc": "THEFT",
        "mocodes": "0100 0101",
        **position,
        **overrides,
    }


def test_near_repeats_at_time_and_distance_boundaries(spark, tmp_path):
    rows = [
        make_report(1),
        make_report(1, 60),
        make_report(2, 0, -199),
        make_report(3, 14 * SECONDS_PER_DAY + 60, 199),
        make_report(4, 14 * SECONDS_PER_DAY + 61, -3),
    ]
    data_dir = write_tables(
        tmp_path,
        incidents_2020s=[*rows, make_report(5, 5, 201)],
        mo_codes=[{"code_line": "0100 gun"}],
    )
    expected = [
        (1, 1, 60),
        (2, 0, None),
        (3, 1, 14 * SECONDS_PER_DAY),
        (4, 0, None),
        (5, 0, None),
    ]
    assert_same_rows(near_repeat_incidents(spark, data_dir), expected)


def test_count_preceding_events_handles_dense_positions_and_corrected_reports(
    spark, monkeypatch
):
    monkeypatch.setattr(forerunners, "CROWDED_MOMENTS", 3)
    monkeypatch.setattr(forerunners, "_CUBES_PER_RADIUS", (2, 8))
    rng = random.Random(4)
    events = [
        (
            max(rng.randrange(-100, 900), 0),
            34 + rng.randrange(450) / 111_190,
            -118.0,
            rng.randrange(250),
        )
        for _ in range(600)
    ]
    gaps = {event[0]: {} for event in events}
    for event_id, lat, lon, time in events:
        for other_id, other_lat, other_lon, other_time in events:
            if (
                other_id != event_id
                and 0 < time - other_time <= 100
                and distance_km(lat, lon, other_lat, other_lon) <= 0.2
            ):
                gaps[event_id][other_id] = min(
                    time - other_time, gaps[event_id].get(other_id, 100)
                )
    expected = [
        (event_id, len(event_gaps), min(event_gaps.values(), default=None))
        for event_id, event_gaps in gaps.items()
    ]
    events_df = create_local_df(
        spark, events, "id bigint, lat double, lon double, time bigint"
    )
    assert_same_rows(forerunners.count_preceding_events(events_df, 0.2, 100), expected)


def test_count_preceding_events_avoids_row_explosion_in_dense_cluster(
    spark, monkeypatch
):
    visit_counts = []
    original_add_up = forerunners._add_up
    monkeypatch.setattr(
        forerunners,
        "_add_up",
        lambda visits_df: visit_counts.append(visits_df.count())
        or original_add_up(visits_df),
    )
    dense_df = spark.range(2_000).selectExpr(
        "id", "34D + id / 1e7 AS lat", "-118D AS lon", "id AS time"
    )
    expected = [
        (event_id, event_id, 1 if event_id else None) for event_id in range(2_000)
    ]
    assert_same_rows(
        forerunners.count_preceding_events(dense_df, 0.2, 14 * SECONDS_PER_DAY),
        expected,
    )
    assert visit_counts[0] < 3 * 2_000


def test_crime_series_matches_brute_force_on_dense_clusters(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(3)
    rows = [
        make_report(
            rng.randrange(2_000),
            rng.randrange(90 * SECONDS_PER_DAY),
            rng.randrange(8) * 390 + rng.uniform(0, 100),
            mocodes=" ".join(rng.sample("abcde", 2)),
        )
        for _ in range(700)
    ]

    def is_linked(left, right):
        is_nearby = (
            distance_km(left["lat"], left["lon"], right["lat"], right["lon"]) <= 0.3
        )
        is_candidate = (
            is_nearby
            and set(left["mocodes"]) == set(right["mocodes"])
            and left["dr_no"] != right["dr_no"]
        )
        return is_candidate and abs(
            report_time(left["date_rptd"]) - report_time(right["date_rptd"])
        ) <= timedelta(days=14)

    series = components(
        [
            (left["dr_no"], right["dr_no"])
            for left, right in combinations(rows, 2)
            if is_linked(left, right)
        ]
    )
    sizes = Counter(series.values())
    expected = [
        (dr_no, series_id, sizes[series_id]) for dr_no, series_id in series.items()
    ]
    assert_same_rows(
        crime_series(spark, write_tables(tmp_path, incidents_2010s=rows)), expected
    )


def test_spanning_links_avoids_row_explosion_in_dense_cluster(spark):
    dense_df = spark.range(2_000).selectExpr(
        "id",
        "1L AS kind",
        "34D + id / 1e7 AS lat",
        "-118D AS lon",
        "id AS time",
        "array('a', 'b') AS tokens",
    )
    assert spanning_links(dense_df, 0.3, 14 * SECONDS_PER_DAY).count() < 3 * 2_000


def test_refiled_audit_links_reports_transitively_and_excludes_non_matches(
    spark, tmp_path
):
    original = make_report(9, vict_age=30, mocodes="a b c")
    refiled_rows = [
        make_report(
            2, SECONDS_PER_DAY, 99, vict_age=31, mocodes="d,c,b", crm_cd_desc=" theft"
        ),
        make_report(3, 2 * SECONDS_PER_DAY, 198, vict_age=0, mocodes=None),
    ]
    unmatched_rows = [
        original | {"dr_no": 4, "vict_age": 28},
        original | {"dr_no": 5, "mocodes": "a x y"},
        original | {"dr_no": 6, "crm_cd_desc": "ARSON"},
        make_report(7, -SECONDS_PER_DAY - 1, mocodes=None),
        make_report(8, 0, -101, mocodes=None),
        original | {"dr_no": None},
    ]
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=[original, original],
        desk_reports=refiled_rows + unmatched_rows,
    )
    assert_same_rows(
        refiled_report_audit(spark, data_dir),
        [(9, 9, 3, 0), (2, 9, 3, SECONDS_PER_DAY), (3, 9, 3, 2 * SECONDS_PER_DAY)],
    )


def test_refiled_audit_groups_only_dense_time_windows_without_losing_matches(
    spark, tmp_path, monkeypatch
):
    grouped_counts = []
    original_tie_to_leaders = linkage._tie_to_leaders
    monkeypatch.setattr(
        linkage,
        "_tie_to_leaders",
        lambda df, keys: grouped_counts.append(df.count())
        or original_tie_to_leaders(df, keys),
    )
    chained_rows = [make_report(i, i * SECONDS_PER_DAY, i * 99) for i in range(40)]
    duplicate_rows = [chained_rows[20] | {"dr_no": i} for i in range(100, 400)]
    unmatched_rows = [
        make_report(1_000 + i, i * (SECONDS_PER_DAY + 1), -500)
        for i in range(100, 1_100)
    ]
    expected = [(i, 0, 340, i * SECONDS_PER_DAY) for i in range(40)]
    expected += [(row["dr_no"], 0, 340, 20 * SECONDS_PER_DAY) for row in duplicate_rows]
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=chained_rows + unmatched_rows,
        desk_reports=duplicate_rows,
    )
    assert_same_rows(refiled_report_audit(spark, data_dir), expected)
    assert len(duplicate_rows) < sum(grouped_counts) < len(unmatched_rows)
