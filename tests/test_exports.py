"""Tests for export output and the ordering of sorted listings."""

from __future__ import annotations

import pytest

from beatledger.plans.drilldown.postal import zip_directory
from beatledger.plans.drilldown.subtotals import area_yearbook, offences_by_frequency
from beatledger.plans.income.per_person import income_per_person_csv
from beatledger.plans.ingest.exports import incidents_csv_export, zone_profiles_export
from beatledger.plans.ingest.release import public_release
from beatledger.sources.schemas import INCIDENT_COLUMNS
from tests.comparing import assert_same_rows, read_report_lines, collect_tuples
from tests.made_up import write_tables

MARCH_TIMESTAMP = "03/04/2015 01:30:00 PM"


def test_incidents_export_writes_csv_and_rejects_overwrite(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=[{"dr_no": 1, "crm_cd_desc": 'A, "B"'}],
        incidents_2020s=[{"dr_no": 2}],
    )
    incidents_csv_export(spark, data_dir, tmp_path, "first")
    lines = set(read_report_lines(tmp_path / "incidents_first", single=False))
    assert lines == {",".join(INCIDENT_COLUMNS), '1,,,,"A, ""B""",,,,,', "2,,,,,,,,,"}
    with pytest.raises(FileExistsError):
        incidents_csv_export(spark, data_dir, tmp_path, "first")


def test_zone_profiles_export_overwrites_and_writes_multiple_part_files(
    spark, tmp_path, as_if_huge
):
    for zip_codes in (range(30), range(100, 120)):
        census_rows = [
            {"zip_code": str(code), "total_population": 5} for code in zip_codes
        ]
        zone_profiles_export(
            spark,
            write_tables(tmp_path / str(zip_codes[0]), zip_census=census_rows),
            tmp_path,
        )
        lines = set(read_report_lines(tmp_path / "zone_profiles_current", single=False))
        assert lines == {
            "zip_code,population,income_per_person",
            *(f"{code},5," for code in zip_codes),
        }
    assert len(list(tmp_path.glob("zone_profiles_current/part-*"))) > 1


def test_income_per_person_csv_drops_invalid_household_sizes(spark, tmp_path):
    (tmp_path / "zip_census.csv").write_text(
        "Zip Code,Average Household Size\n01,2\n01,NaN\n01,Infinity\n01,0\n"
    )
    (tmp_path / "zip_income.csv").write_text(
        'Zip Code,Estimated Median Income\n01,"$1,000"\n'
    )
    assert_same_rows(income_per_person_csv(spark, tmp_path), [("01", 500.0)])


def test_listings_are_sorted(spark, awkward, as_if_huge):
    def nulls_first(row):
        return [(value is not None, value) for value in row]

    counts = [row[-1] for row in collect_tuples(offences_by_frequency(spark, awkward))]
    assert counts == sorted(counts, reverse=True) and len(set(counts)) > 2
    for listing, num_key_columns in ((area_yearbook, 2), (zip_directory, 1)):
        sort_keys = [
            row[:num_key_columns] for row in collect_tuples(listing(spark, awkward))
        ]
        assert (
            sort_keys == sorted(sort_keys, key=nulls_first) and len(set(sort_keys)) > 2
        )


def test_public_release_generalizes_as_needed_and_accounts_for_all_rows(
    spark, tmp_path
):
    def report(dr_no, month=3, lat=34.055, offence="THEFT"):
        return {
            "dr_no": dr_no,
            "date_rptd": f"{month:02d}{MARCH_TIMESTAMP[2:]}",
            "lat": lat,
            "lon": 1.0,
            "crm_cd_desc": offence,
        }

    rows = [report(dr_no) for dr_no in range(5)] + [
        report(10 + month, month) for month in range(4, 9)
    ]
    rows += [
        report(20 + i, lat=35.005 + i / 100, offence=f"RARE {i}") for i in range(5)
    ]
    rows += [report(30, lat=36.0)] * 5 + [report(None), {"dr_no": 31}]
    release_df = public_release(
        spark, write_tables(tmp_path, incidents_2020s=rows), tmp_path
    )
    expected = [(1, 3, 3405, "THEFT"), (2, 1, 3405, "THEFT"), (3, 1, 350, None)] * 5
    assert_same_rows(
        release_df.selectExpr(
            "detail_level", "month(period_start)", "cell_y", "offence"
        ),
        expected,
    )
    withheld_df = spark.read.parquet(f"{tmp_path}/public_release/withheld").select(
        "dr_no", "reason"
    )
    assert_same_rows(
        withheld_df, [(30, "too_rare")] * 5 + [(None, "incomplete"), (31, "incomplete")]
    )
