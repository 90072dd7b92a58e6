"""Tests for extract ingestion, value normalization and report restatement. All malformed data is synthetic."""

from __future__ import annotations

from datetime import datetime

from beatledger.plans.ingest.extracts import land_extracts
from beatledger.plans.quality.repair import incident_repair
from beatledger.plans.upkeep.restatement import restate_reports
from beatledger.sources.schemas import PERIODS
from tests.comparing import assert_same_rows
from tests.made_up import make_records, write_tables


def test_landing_ingests_each_line_of_completed_csv_files_once(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "5")
    (tmp_path / "inbox").mkdir()
    for name, content in {
        "a (1)+%20.csv": "\ufeffx\r\n\r\ny \r\ufeffz",
        "b.csv": "",
        "c.CSV": "x",
        "d.csv.part": "x",
    }.items():
        (tmp_path / "inbox" / name).write_bytes(content.encode())
    land_extracts(spark, f"{tmp_path}/inbox", tmp_path)
    expected = [
        ("a (1)+%20.csv", *line) for line in enumerate(["x", "", "y ", "\ufeffz"], 1)
    ]
    assert_same_rows(land_extracts(spark, f"{tmp_path}/inbox", tmp_path), expected)


def test_repair_logs_changes_and_is_idempotent(spark, tmp_path):
    columns = ["area", "area_name", "crm_cd_desc", "mocodes", "status"]
    before = [
        (1, "B", "theft ", "100,01010100 x", " ic"),
        (1, "A", "THEFT", "0101_0101 99", "zz "),
        (1, None, None, "-", None),
    ]
    after = [
        (1, "A", "THEFT", "0100 0101 x", "IC"),
        (1, "A", "THEFT", "0101 99", "zz "),
        (1, "A", None, None, None),
    ]
    unchanged_row = (None, "C", "ARSON", "01000999", "AA")
    rows = [dict(zip(columns, row)) for row in [*before, unchanged_row]]
    data_dir = write_tables(
        tmp_path,
        incidents_2020s=rows,
        mo_codes=make_records("mo_codes", ("0100 one",), ("0101 two",)),
    )
    assert_same_rows(
        incident_repair(spark, data_dir, tmp_path).select(*columns, "repaired"),
        [*((*row, True) for row in after), (*unchanged_row, False)],
    )
    expected_changes = [
        change
        for pair in zip(before, after)
        for change in zip(columns, *pair)
        if change[1] != change[2]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/incident_repair/changes").drop(
            "source_table", "dr_no"
        ),
        expected_changes,
    )
    repaired_paths = {
        table: f"{tmp_path}/incident_repair/{table}.parquet" for table in PERIODS
    }
    assert (
        incident_repair(
            spark, repaired_paths | {"mo_codes": data_dir / "mo_codes.parquet"}
        )
        .filter("repaired")
        .isEmpty()
    )


def test_restatement_applies_updates_to_existing_and_newly_ingested_reports(
    spark, tmp_path
):
    timestamp = datetime(2021, 1, 1)
    assault = {
        "dr_no": 1,
        "area_name": "A",
        "crm_cd_desc": "AGGRAVATED ASSAULT",
        "vict_age": 5,
        "mocodes": "7",
        "lat": 1.0,
        "lon": 2.0,
    }
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=[assault],
        extract_lines=make_records(
            "extract_lines",
            ("f", 1, "DR_NO,Status"),
            ("f", 2, "2,IC"),
            ("f", 3, "3,IC"),
        ),
        case_updates=make_records(
            "case_updates",
            (1, 1, "WITHDRAW", None, timestamp, timestamp),
            (2, 2, "STATUS", "AA", timestamp, timestamp),
        ),
        stations=make_records("stations", ("S", 1.0, 2.0)),
        mo_codes=make_records("mo_codes", ("7 gun",)),
    )
    expected = [
        ("age_band_counts", None, "Children < 18", "victims", 1.0, None),
        ("closure_rate_rank", None, "A", "solved_rate", 1.0, None),
        ("closure_rate_rank", None, "A", "rate_rank", 1.0, None),
        ("closure_rate_rank", None, None, "solved_rate", None, 0.5),
        ("closure_rate_rank", None, None, "rate_rank", None, 1.0),
        ("nearest_station_stats", None, "S", "incident_count", 1.0, None),
        ("nearest_station_stats", None, "S", "average_crime_distance", 0.0, None),
    ]
    assert_same_rows(restate_reports(spark, data_dir, tmp_path, "june"), expected)
    restated_df = spark.read.parquet(
        f"{tmp_path}/restate_reports_june/incidents_2020s.parquet"
    )
    assert_same_rows(restated_df.select("dr_no", "status"), [(2, "AA"), (3, "IC")])
