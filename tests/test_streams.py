"""Stream jobs give the batch answer whatever the order of arrival, and across stops at the worst moments."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from beatledger.catalog import TOPICS
from beatledger.sources.schemas import INCIDENT_HEADER, PERIODS
from beatledger.statements import get_duckdb_sql
from beatledger.streaming.alerts import stream_location_episodes, stream_quick_closures
from beatledger.streaming.counts import stream_age_band_counts, stream_area_windows
from beatledger.streaming.intake import stream_update_intake
from beatledger.streaming.runner import Pace, StreamJob
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import format_report_date, make_records, write_table, write_tables

STREAMED_TABLES = [
    "incidents_2010s",
    "incidents_2020s",
    "case_updates",
    "extract_lines",
]


def create_landing_dirs(
    awkward: Path, folder: Path, streamed: list[str] = STREAMED_TABLES
) -> dict[str, Path]:
    """The awkward tables, with empty folders in place of the streamed ones."""
    for table in streamed:
        (folder / table).mkdir()
    return {path.stem: path for path in awkward.iterdir()} | {
        table: folder / table for table in streamed
    }


def uncommit_last_batch(folder: Path) -> None:
    """Leave the checkpoints as if the job had died after writing a batch but before recording that."""
    for commits in folder.glob("checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        for path in [commits / str(last), *commits.glob(f".{last}.*")]:
            path.unlink()


@pytest.mark.parametrize("job", TOPICS["Streams"])
def test_shuffled_arrival_with_stops(
    spark, awkward, awkward_rows, tmp_path, stop_before_commit, job
):
    streamed = (
        ["case_updates"] if job.__name__ == "stream_closure_rates" else STREAMED_TABLES
    )
    data = create_landing_dirs(awkward, tmp_path, streamed)

    def deliver(half: int) -> None:
        for table in streamed:
            rng = random.Random(table)
            whole_files = table == "extract_lines"
            halves = (
                int(row["file_name"][-5]) % 2 if whole_files else rng.randrange(2)
                for row in awkward_rows[table]
            )
            rows = [
                row
                for row, chosen in zip(awkward_rows[table], halves)
                if chosen == half
            ]
            write_table(data[table] / f"{half}.parquet", table, rows)

    deliver(0)
    job(spark, data, tmp_path)
    deliver(1)
    uncommit_last_batch(tmp_path / job.__name__)
    if job not in (stream_update_intake, stream_quick_closures):
        with stop_before_commit():
            job(spark, data, tmp_path)
    assert_matches_sql(job(spark, data, tmp_path), get_duckdb_sql(job), awkward)


@pytest.mark.parametrize(
    "job", [job for job in TOPICS["Streams"] if job.__name__ != "stream_closure_rates"]
)
def test_before_any_file_has_arrived(spark, awkward, tmp_path, job):
    assert job(spark, create_landing_dirs(awkward, tmp_path), tmp_path).isEmpty()


def test_counts_are_published_after_each_batch(spark, awkward, tmp_path):
    data = create_landing_dirs(awkward, tmp_path)
    for number in range(3):
        write_table(
            data["incidents_2020s"] / f"{number}.parquet",
            "incidents_2020s",
            [{"crm_cd_desc": "THEFT"}],
        )
    stream_age_band_counts(
        spark, data, tmp_path, pace=Pace(files_per_batch=1), phrase="THEFT"
    )
    published = spark.read.parquet(f"{tmp_path}/stream_age_band_counts/counts").orderBy(
        "version"
    )
    assert [row.victims for row in published.collect()] == [1, 2, 3]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rows_without_a_valid_date_are_set_aside(spark, awkward, tmp_path):
    data = create_landing_dirs(awkward, tmp_path)
    rows = [
        {"dr_no": 1, "date_rptd": "01/06/2020 12:00:00 AM"},
        {"dr_no": 2, "date_rptd": "1/6/2020"},
        {"dr_no": 3},
    ]
    write_table(data["incidents_2020s"] / "0.parquet", "incidents_2020s", rows)
    starts = stream_area_windows(spark, data, tmp_path, weeks=2).selectExpr(
        "string(window_start)"
    )
    assert_same_rows(starts, [("2019-12-30",), ("2020-01-06",)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stream_area_windows/undated").select("dr_no"),
        [(2,), (3,)],
    )


def test_a_late_report_joins_two_episodes(spark, awkward, tmp_path):
    data = create_landing_dirs(awkward, tmp_path)

    def episodes_after(*days: int):
        address = {"lat": 34.0, "lon": -118.0}
        rows = [
            {"dr_no": day, "date_rptd": f"03/{day:02d}/2020 02:30:00 AM", **address}
            for day in days
        ]
        write_table(
            data["incidents_2020s"] / f"{days[0]}.parquet", "incidents_2020s", rows
        )
        return stream_location_episodes(spark, data, tmp_path).selectExpr(
            "day(first_at)", "day(last_at)", "incidents"
        )

    assert_same_rows(episodes_after(1, 2, 16, 17, 30), [(1, 2, 2), (16, 17, 2)])
    assert_same_rows(episodes_after(9), [(1, 17, 5)])


def test_files_that_lack_declared_columns_are_refused(spark, awkward, tmp_path):
    data = create_landing_dirs(awkward, tmp_path)
    write_table(data["case_updates"] / "0.parquet", "stations", [])
    with pytest.raises(ValueError, match="update_id"):
        stream_update_intake(spark, data, tmp_path)


def test_tables_under_the_published_headers_can_be_streamed(spark, awkward, tmp_path):
    data = create_landing_dirs(awkward, tmp_path)
    for table in PERIODS:
        headers = [header + " " * (header == "AREA") for header in INCIDENT_HEADER]
        pq.write_table(
            pq.read_table(awkward / f"{table}.parquet").rename_columns(headers),
            data[table] / "0.parquet",
        )
    assert_matches_sql(
        stream_age_band_counts(spark, data),
        get_duckdb_sql(stream_age_band_counts),
        awkward,
    )


def test_a_watching_stream_takes_a_burst_of_files_in_one_batch(
    spark, awkward, tmp_path
):
    data = create_landing_dirs(awkward, tmp_path)
    write_table(
        data["case_updates"] / "first.parquet", "case_updates", [{"update_id": 0}]
    )
    job = StreamJob(spark, "burst", data, tmp_path, Pace(interval="1 second"))
    stream = job.read("case_updates")
    for number in range(1, 9):
        write_table(
            data["case_updates"] / f"{number}.parquet",
            "case_updates",
            [{"update_id": number}],
        )
    query = job.appending(stream, "copy").start()
    query.processAllAvailable()
    query.stop()
    assert query.recentProgress[0].numInputRows == 9


def test_quick_closures_at_the_limits_of_the_period(spark, tmp_path):
    reported = datetime(2020, 3, 1, 12)
    gaps = [-1, 0, 30 * 86_400, 30 * 86_400 + 1]
    updates = [
        (gap, 1, "STATUS", None, reported + timedelta(seconds=gap), reported)
        for gap in gaps * 2
    ]
    updates += [
        (7, 1, "STATUS", "IC", reported, reported),
        (8, 1, "WITHDRAW", None, reported, reported),
    ]
    incidents = [{"dr_no": 1, "date_rptd": format_report_date(reported)}] * 2
    data = write_tables(
        tmp_path,
        incidents_2020s=incidents,
        case_updates=make_records("case_updates", *updates),
    )
    assert_same_rows(
        stream_quick_closures(spark, data),
        [(gap, reported, 1, gap) for gap in gaps[1:3]],
    )
