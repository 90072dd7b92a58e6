"""Boundary-condition tests for the jobs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from beatledger.plans.closure.timelines import closure_rate_as_of, open_case_backlog
from beatledger.plans.ingest.extracts import extract_column_types, extract_header_check
from beatledger.plans.methods.patterns import frequent_mo_sets, mo_code_pairs
from beatledger.plans.trends.volumes import daily_spikes
from beatledger.plans.upkeep.statuses import case_status_history
from tests.comparing import assert_same_rows
from tests.made_up import format_report_date, make_records, write_tables


def day(offset: int, seconds: int = 0) -> datetime:
    return datetime(2020, 1, 1) + timedelta(offset, seconds)


def make_report(dr_no, reported_at=day(0), status="IC", area=1):
    return {
        "dr_no": dr_no,
        "date_rptd": format_report_date(reported_at),
        "status": status,
        "area": area,
        "area_name": "A",
    }


def make_updates(*changes):
    """Build updates with sequential IDs from (dr_no, timestamp, status) tuples. A missing status means a withdrawal."""
    rows = [
        (
            update_id,
            dr_no,
            "STATUS" if status else "WITHDRAW",
            status,
            timestamp,
            timestamp,
        )
        for update_id, (dr_no, timestamp, status) in enumerate(changes)
    ]
    return make_records("case_updates", *rows)


def make_extract_lines(**lines_by_file):
    return make_records(
        "extract_lines",
        *(
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 7)
        ),
    )


def test_closure_rate_includes_updates_at_horizon_boundary(spark, tmp_path):
    updates = make_updates(
        (1, day(30), "AA"),
        (2, day(30, 1), "AA"),
        (3, day(90), "AA"),
        (3, day(90), None),
    )
    data_dir = write_tables(
        tmp_path,
        incidents_2020s=[
            make_report(1),
            make_report(2),
            make_report(3),
            make_report(4),
        ],
        case_updates=updates,
    )
    expected = [
        (2020, "A", 30, 4, 1 / 4),
        (2020, "A", 90, 3, 2 / 3),
        (2020, "A", 365, 3, 2 / 3),
    ]
    assert_same_rows(closure_rate_as_of(spark, data_dir), expected)


def test_backlog_at_month_boundary(spark, tmp_path):
    updates = make_updates(
        (1, day(31, -1), "AA"), (2, day(31), "AA"), (1, day(60), "CC")
    )
    rows = [
        make_report(1),
        make_report(2),
        make_report(3, day(60)),
        make_report(3, day(61), "AA"),
    ]
    data_dir = write_tables(tmp_path, incidents_2020s=rows, case_updates=updates)
    expected = [
        ("A", date(2020, month, 1), cases) for month, cases in [(1, 1), (2, 0), (3, 1)]
    ]
    assert_same_rows(open_case_backlog(spark, data_dir), expected)


def test_status_history_ignores_superseded_and_unchanged_states(spark, tmp_path):
    updates = make_updates(
        (1, day(0), "IC"),
        (1, day(1), "AA"),
        (1, day(1), "IC"),
        (1, day(2), None),
        (1, day(3), "IC"),
    )
    expected = [
        (1, day(0), day(2), False, "IC"),
        (1, day(2), day(3), True, None),
        (1, day(3), None, False, "IC"),
    ]
    assert_same_rows(
        case_status_history(spark, write_tables(tmp_path, case_updates=updates * 2)),
        expected,
    )


def test_count_equal_to_threshold_is_not_a_spike(spark, tmp_path):
    # Two reports every other day give a mean of 1 and a standard deviation of 1, so the threshold is 4.
    rows = [
        make_report(dr_no, day(offset), area=area)
        for area in (1, 2)
        for offset in range(0, 28, 2)
        for dr_no in (1, 2)
    ]
    bursts = [(1, 28, 4), (2, 28, 5), (3, 27, 9), (4, 28, 2), (5, 28, 3)]
    rows += [
        make_report(dr_no, day(offset), area=area)
        for area, offset, count in bursts
        for dr_no in range(count)
    ]
    expected = [(2, day(28).date(), 5, 1.0, 1.0), (5, day(28).date(), 3, 0.0, 0.0)]
    assert_same_rows(
        daily_spikes(spark, write_tables(tmp_path, incidents_2020s=rows * 2)), expected
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (mo_code_pairs, ("a", "b", 5, 5, 6, 5 * 7 / 30)),
        (frequent_mo_sets, ("a b", 2, 5, 0.2)),
    ],
)
def test_code_sets_require_min_support_of_five_rows(spark, tmp_path, job, expected):
    rows = [{"mocodes": "a b c", "status": "IC"}] * 4 + [
        {"mocodes": codes} for codes in ("b,a a", "b", "c", "-", None)
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, incidents_2010s=rows)), [expected]
    )


def test_header_check_classifies_each_header_variant(spark, tmp_path):
    other_columns = (
        "Date Rptd,AREA,AREA NAME,Crm Cd Desc,Mocodes,Vict Age,Status,LAT,LON"
    )
    lines = make_extract_lines(
        a=[f'"DR_NO",{other_columns}', "", "1", f'"DR_NO",{other_columns}'],
        b=[f"{other_columns},DR_NO"],
        c=[f"dr_no ,{other_columns}"],
        d=[f"DR_NO,{other_columns},lat"],
        e=[f"{other_columns},Remarks"],
    )
    expected = [
        ("a", "position", [], [], 1),
        ("b", "name", [], [], 0),
        ("c", "repair", [], [], 0),
        ("d", "mismatch", [], [], 0),
        ("e", "mismatch", ["dr_no"], ["remarks"], 0),
    ]
    assert_same_rows(
        extract_header_check(spark, write_tables(tmp_path, extract_lines=lines)),
        expected,
    )


def test_type_inference_at_numeric_range_limits(spark, tmp_path):
    lines = make_extract_lines(
        f=[
            "a,b,c,d,e,f",
            f"{2**31 - 1},{2**31},{2**63 - 1},{2**63},1,",
            f"{-(2**31)}, 007,1,1,NaN,",
            "x,x",
        ]
    )
    expected_types = [
        ("int", 2),
        ("bigint", 2),
        ("bigint", 2),
        ("double", 2),
        ("string", 2),
        ("string", 0),
    ]
    expected = [
        ("f", position, name, *type_and_count)
        for position, (name, type_and_count) in enumerate(
            zip("abcdef", expected_types), 1
        )
    ]
    assert_same_rows(
        extract_column_types(spark, write_tables(tmp_path, extract_lines=lines)),
        expected,
    )
