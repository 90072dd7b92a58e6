"""Test that only episodes adjacent to new reports are recomputed."""

from __future__ import annotations

from datetime import datetime, timedelta

from beatledger.operators.episodes import (
    find_non_singleton_episodes,
    recompute_affected_episodes,
    time_block,
)
from beatledger.sources.tables import create_local_df
from tests.comparing import assert_same_rows


def day(offset):
    return datetime(2021, 1, 1, 12) + timedelta(days=offset)


def make_reports_df(spark, report_days):
    df = [
        (dr_no, 34.0, -118.0, day(offset).isoformat()) for dr_no, offset in report_days
    ]
    df = create_local_df(
        spark, df, "dr_no bigint, lat double, lon double, reported_at timestamp_ntz"
    )
    return df.withColumn("block", time_block("reported_at", 7))


def test_late_reports_merge_and_extend_only_adjacent_episodes(spark):
    to_merge = [(1, 0), (2, 7), (3, 14), (4, 28), (1, 30)]
    unaffected = [(5, 100), (6, 101)]
    same_dr_no = [(7, 200), (7, 207), (7, 214), (7, 221)]
    existing_df = make_reports_df(
        spark, [*to_merge, *unaffected, *same_dr_no, (8, 300), (9, 400)]
    )
    new_df = make_reports_df(spark, [(10, 21), (11, 193), (12, 307), (13, 408)])
    expected = [(0, 30, 5), (28, 30, 0), (193, 221, 2), (200, 221, 0), (300, 307, 2)]
    assert_same_rows(
        recompute_affected_episodes(
            new_df, existing_df, find_non_singleton_episodes(existing_df, 7), 7
        ),
        [
            (34.0, -118.0, day(start), day(end), incidents)
            for start, end, incidents in expected
        ],
    )


def test_empty_batch_produces_no_changes(spark):
    existing_df = make_reports_df(spark, [(1, 0), (2, 1)])
    assert (
        recompute_affected_episodes(
            make_reports_df(spark, []),
            existing_df,
            find_non_singleton_episodes(existing_df, 7),
            7,
        ).collect()
        == []
    )
