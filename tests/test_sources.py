"""Tests for readers, writers and versioned tables."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatledger.scratch import new_scratch_path, get_scratch_dir
from beatledger.sources import sinks, versions
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import INCIDENT_COLUMNS
from beatledger.sources.tables import create_local_df, read_incidents, read_table
from beatledger.sources.text_files import read_csv, read_delimited, read_numbered_lines
from beatledger.sources.versions import VersionedTables
from tests.comparing import assert_same_rows, read_report_lines, collect_tuples


def write_period_tables(
    directory: Path, data_2010s: dict, data_2020s: dict
) -> dict[str, str]:
    paths = {
        "incidents_2010s": f"{directory}/earlier.parquet",
        "incidents_2020s": f"{directory}/current.parquet",
    }
    for path, columns in zip(paths.values(), (data_2010s, data_2020s)):
        pq.write_table(pa.table(columns), path)
    return paths


def test_read_incidents_unions_periods_with_schema_drift(spark, tmp_path):
    data_2010s = {
        "AREA ": [1],
        "Date Rptd": [datetime(2015, 3, 8, 2, 30)],
        "Premis.Cd": ["x"],
    }
    data_2020s = {"premis.cd": ["y"], "Date Rptd": ["junk"], "AREA": ["2"]}
    incidents_df = read_incidents(
        spark, write_period_tables(tmp_path, data_2010s, data_2020s)
    )
    assert incidents_df.dtypes == [
        ("area", "int"),
        ("date_rptd", "string"),
        ("premis.cd", "string"),
    ]
    assert_same_rows(
        incidents_df, [(1, "03/08/2015 02:30:00 AM", "x"), (2, "junk", "y")]
    )


def test_read_incidents_rejects_periods_with_mismatched_columns(spark, tmp_path):
    with pytest.raises(
        ValueError, match="incidents_2010s lacks the required columns: status"
    ):
        read_incidents(
            spark,
            write_period_tables(
                tmp_path, {"AREA": [1]}, {"AREA": [1], "Status": ["IC"]}
            ),
        )


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward, awkward_rows, tmp_path
):
    sinks.write_csv(read_table(spark, awkward, "incidents_2020s"), f"{tmp_path}/out")
    expected = [
        [None if value == "" else value for value in row.values()]
        for row in awkward_rows["incidents_2020s"]
    ]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", INCIDENT_COLUMNS, multiLine=True), expected
    )


def test_read_csv_resolves_types_by_header_not_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffVict Age,No. 2,LAT\n 7 ,007,north\n34.5," a,b",1e1\n', "utf-8"
    )
    df = read_csv(spark, f"{tmp_path}/a.csv", INCIDENT_COLUMNS)
    assert df.dtypes == [("Vict Age", "int"), ("No. 2", "string"), ("LAT", "double")]
    assert collect_tuples(df) == [(7, "007", None), (None, " a,b", 10.0)]


def test_read_delimited_returns_one_row_per_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text('1 "a ""b"" \\" 2.5\n  \n\nx #y\n2 \tz 3 surplus\n')
    df = read_delimited(
        spark, f"{tmp_path}/a.txt", " ", {"a": "int", "b": "string", "c": "double"}
    )
    null_row = (None, None, None)
    assert collect_tuples(df) == [
        (1, 'a "b" \\', 2.5),
        null_row,
        null_row,
        (None, "#y", None),
        (2, "\tz", 3.0),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "700")
    large_file_lines = [f"line {i}" if i % 9 else "" for i in range(500)]
    files = {"big 1+1.csv": large_file_lines, "packed.csv.gz": ["a", "b"]}
    for name, lines in files.items():
        content = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("single_file", [True, False])
def test_report_is_complete_and_sorted_in_single_or_multiple_files(
    spark, tmp_path, as_if_huge, single_file
):
    report = sinks.Report(spark, "long", str(tmp_path), "1", single_file=single_file)
    report.write_text(spark.range(100).selectExpr("id * 37 % 100 AS n"), ["n"])
    assert (len(list(tmp_path.glob("long_1/part-*"))) == 1) == single_file
    assert read_report_lines(tmp_path / "long_1", single=False) == [
        repr((n,)) for n in range(100)
    ]


def test_bucket_filter_prunes_partitions_by_key(spark, tmp_path):
    for label, row_count in (("nothing", 0), ("many", 3_000)):
        with VersionedTables(spark, str(tmp_path)).step(label) as write:
            write("state", versions.assign_buckets(spark.range(row_count), ["id"]))
        state_df = VersionedTables(spark, str(tmp_path)).appended("state")
        assert state_df.count() == row_count
    pruned_df = state_df.filter(
        versions.bucket_pruning_filter(spark.range(7, 8), ["id"])
    )
    assert (
        "PartitionFilters: [isnotnull(bucket"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    ids = [row.id for row in pruned_df.collect()]
    assert 7 in ids and len(ids) < 150


@pytest.mark.parametrize("name", ["", "..", ".parquet", "a/../..", "_hidden", "a*"])
def test_output_path_rejects_unsafe_names(spark, name):
    with pytest.raises(ValueError, match="cannot be used"):
        output_path(spark, "/reports", name)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_uncommitted_step_is_not_visible_to_readers(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    assert tables.latest("numbers") is None
    with tables.step("first/one.csv") as write:
        write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), tables.step("second") as write:
        write("numbers", spark.range(5, 9))
        raise InterruptedError
    assert collect_tuples(VersionedTables(spark, str(tmp_path)).latest("numbers")) == [
        (0,)
    ]
    with tables.step("second") as write:
        write("numbers", spark.range(1, 2))
    assert tables.labels() == ["first/one.csv", "second"]
    assert_same_rows(tables.appended("numbers"), [(0,), (1,)])


def test_later_steps_replace_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    tables = VersionedTables(spark, str(tmp_path))
    for rows in (
        [(1, "a"), (1, "b"), (None, "c"), (2, "d")],
        [(1, "e"), (None, "f"), (None, "g")],
        [],
    ):
        with tables.step("change") as write:
            write("pairs", create_local_df(spark, rows, "key int, value string"))
    expected = [(1, "e"), (None, "f"), (None, "g"), (2, "d")]
    assert_same_rows(tables.merged("pairs", ["key"]), expected)
    tables.compact("pairs", ["key"])
    assert_same_rows(tables.appended("pairs"), expected)
