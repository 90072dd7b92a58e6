"""Tests for ingestion and table maintenance jobs: persisted output, idempotency and failure recovery."""

from __future__ import annotations

from datetime import datetime

import pytest

from beatledger.plans.ingest.extracts import extract_load, land_extracts
from beatledger.plans.quality.validation import incident_validation
from beatledger.plans.upkeep.deliveries import IncrementalRanking
from beatledger.plans.upkeep.reports import extract_upsert, incident_master_table
from beatledger.plans.upkeep.statuses import case_status_merge
from beatledger.sources.tables import create_local_df
from beatledger.sources.versions import VersionedTables
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import make_records, write_tables


def make_extract_lines(file_name: str, *lines: str) -> list[dict]:
    return make_records(
        "extract_lines",
        *((file_name, line_no, line) for line_no, line in enumerate(lines)),
    )


def test_extract_load_ingests_landed_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    # Synthetic extract with a deliberately unclosed quote.
    (tmp_path / "inbox" / "a.csv").write_text(
        'Status,DR_NO\nIC,1\n\n"AA,2\nStatus,DR_NO\nAO,x\n'
    )
    land_extracts(spark, f"{tmp_path}/inbox", tmp_path)
    for _ in range(2):
        extract_load(spark, tmp_path, tmp_path)
    loaded_df = spark.read.parquet(f"{tmp_path}/extract_load/records")
    assert_same_rows(
        loaded_df.select("line_no", "dr_no", "status"), [(2, 1, "IC"), (6, None, "AO")]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/extract_load/quarantine"),
        [("a.csv", 4, '"AA,2')],
    )


def test_upserts_accumulate_and_replayed_files_do_not_overwrite_newer_rows(
    spark, tmp_path, stop_before_commit
):
    existing_rows = [{"dr_no": dr_no, "status": "IC"} for dr_no in (1, 1, 2, None)]
    files = {
        "older": make_extract_lines(
            "a.csv", "DR_NO,Status", "1,AA", "3,AA", ",AA", "4"
        ),
        "newer": make_extract_lines("b.csv", "DR_NO,Status", "3,AO", "3,"),
    }

    def run_upsert(name: str):
        sources = write_tables(
            tmp_path / name, incidents_2020s=existing_rows, extract_lines=files[name]
        )
        return extract_upsert(spark, sources, tmp_path).select(
            "dr_no", "status", "origin"
        )

    tables = VersionedTables(spark, f"{tmp_path}/extract_upsert")
    unchanged_rows = [(1, "AA", "replaced"), (2, "IC", "kept"), (None, "IC", "kept")]
    run_upsert("older")
    with stop_before_commit():
        run_upsert("newer")
    incidents_df = tables.latest("incidents")
    quarantine_df = tables.latest("quarantine")
    assert_same_rows(
        incidents_df.select("dr_no", "status", "origin"),
        [*unchanged_rows, (3, "AA", "inserted")],
    )
    assert_same_rows(
        quarantine_df,
        [("a.csv", 3, ",AA", "missing_dr_no"), ("a.csv", 4, "4", "malformed")],
    )
    for name in ("newer", "older"):
        assert_same_rows(run_upsert(name), [*unchanged_rows, (3, None, "inserted")])


def test_status_merge_restores_withdrawn_case_and_ignores_stale_updates(
    spark, tmp_path
):
    def run_merge(name: str, *updates: tuple):
        feed = [
            (*fields, day and datetime(2020, 1, day), datetime(2021, 1, 1))
            for *fields, day in updates
        ]
        incidents = [{"dr_no": dr_no, "status": "IC"} for dr_no in (1, 2)]
        sources = write_tables(
            tmp_path / name,
            incidents_2010s=incidents,
            case_updates=make_records("case_updates", *feed),
        )
        return case_status_merge(spark, sources, tmp_path).select(
            "dr_no", "status", "update_id"
        )

    invalid_updates = [(12, 9, "STATUS", "AA", 5), (13, 1, "STATUS", "AA", None)]
    first_run_df = run_merge(
        "first",
        (10, 1, "WITHDRAW", None, 5),
        (11, 2, "STATUS", "AA", 5),
        *invalid_updates,
    )
    assert_same_rows(first_run_df, [(2, "AA", 11)])
    quarantine_df = VersionedTables(spark, f"{tmp_path}/case_status_merge").latest(
        "set_aside"
    )
    assert_same_rows(
        quarantine_df.select("update_id", "reason"),
        [(12, "unknown_report"), (13, "incomplete")],
    )
    second_run_df = run_merge(
        "second", (14, 1, "STATUS", "AO", 6), (15, 2, "STATUS", "CC", 4)
    )
    assert_same_rows(second_run_df, [(1, "AO", 14), (2, "AA", 11)])


def test_incremental_ranking_rewrites_only_affected_years_and_is_idempotent(
    spark, tmp_path, stop_before_commit
):
    ranking = IncrementalRanking(spark, str(tmp_path))

    def apply_batch(name: str, *rows: tuple) -> None:
        incidents = [
            (dr_no, f"01/01/{year} 01:00:00 AM", "Larkfen", status)
            for dr_no, year, status in rows
        ]
        schema = "dr_no bigint, date_rptd string, area_name string, status string"
        ranking.apply(name, create_local_df(spark, incidents, schema))

    apply_batch(
        "first", (1, 2010, "IC"), (2, 2011, "IC"), (2, 2011, "IC"), (None, 2012, "AA")
    )
    with stop_before_commit():
        apply_batch("second", (2, 2012, "IC"), (None, 2012, "AA"))
    apply_batch("second", (2, 2012, "IC"), (None, 2012, "AA"))
    assert_same_rows(
        ranking.tables.latest("ranking").select("report_year"), [(2011,), (2012,)]
    )
    apply_batch("third", (2, 2012, "AA"))
    apply_batch("second", (2, 2012, "IC"), (None, 2012, "AA"))
    assert_same_rows(
        ranking.current(),
        [(2010, "Larkfen", 1, 0, 0.0, 1), (2012, "Larkfen", 3, 3, 1.0, 1)],
    )


def test_master_table_is_partitioned_by_year_and_row_counts_reconcile(
    spark, awkward, awkward_rows, tmp_path
):
    version_count = sum(
        row.versions
        for row in incident_master_table(spark, awkward, tmp_path).collect()
    )
    years = {
        path.name.removeprefix("report_year=")
        for path in tmp_path.glob("incident_master_table/reports/report_*")
    }
    assert years == {"2017", "2019", "2020", "__HIVE_DEFAULT_PARTITION__"}
    null_key_count = spark.read.parquet(
        f"{tmp_path}/incident_master_table/unnumbered"
    ).count()
    assert null_key_count > 0 and version_count + null_key_count == len(
        brute_force.incident_rows(awkward_rows)
    )


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward, awkward_rows, tmp_path
):
    incident_validation(spark, awkward, tmp_path)
    valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/incident_validation/{name}")
        for name in ("clean", "quarantine")
    )
    assert (
        invalid_df.filter("size(failed_rules) = 0").isEmpty()
        and not invalid_df.filter("size(failed_rules) > 1").isEmpty()
    )
    combined_df = valid_df.unionByName(invalid_df.drop("failed_rules")).drop(
        "source_table"
    )
    assert_same_rows(combined_df, brute_force.incident_rows(awkward_rows))


def test_validation_fails_without_a_required_column(spark, awkward):
    invalid_sources = dict.fromkeys(
        ["incidents_2010s", "incidents_2020s"], awkward / "zip_centers.parquet"
    )
    with pytest.raises(ValueError, match="dr_no, date_rptd"):
        incident_validation(spark, invalid_sources)
