"""Tests that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from pathlib import Path

import pytest

import beatledger
from beatledger.catalog import JOBS, TOPICS
from beatledger.statements import get_duckdb_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_duckdb_sql(job)]

# Jobs that choose an execution plan based on input size.
SIZE_DEPENDENT_JOBS = [
    "area_station_distances",
    "case_status_history",
    "case_status_merge",
    "closure_rate_as_of",
    "crime_series",
    "extract_upsert",
    "frequent_mo_sets",
    "income_decile_crime",
    "income_per_person",
    "near_repeat_incidents",
    "nearest_station_stats",
    "nearest_stations_by_measure",
    "similar_solved_cases",
    "station_closure_impact",
    "station_radius_counts",
    "stream_area_windows",
    "stream_closure_rates",
    "time_to_closure",
    "weapon_hotspot_clusters",
]

# Jobs that use a scalar computed from their input in a later step, or must return rows on empty input.
FIGURE_DEPENDENT_JOBS = [
    "age_band_cube",
    "codes_to_pattern",
    "crime_series",
    "daily_spikes",
    "incident_master_table",
    "incident_validation",
    "incidents_by_age_export",
    "income_decile_crime",
    "mo_code_pairs",
    "nearest_station_stats",
    "nearest_stations_by_measure",
    "open_case_backlog",
    "station_closure_impact",
    "weapon_hotspot_clusters",
]


def assert_job_matches_sql(spark, job_name: str, data_dir: Path) -> None:
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), get_duckdb_sql(JOBS[job_name]), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data(spark, awkward, name):
    assert_job_matches_sql(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        job.__name__
        for job in TOPICS["Standard reports"]
        if job.__name__ in JOBS_WITH_SQL
    ],
)
def test_job_matches_sql_on_sample_city_data(spark, city, name):
    assert_job_matches_sql(spark, name, city)


def test_checkpoint_self_join_with_aqe_disabled(spark, awkward, as_if_huge, settings):
    settings("spark.sql.adaptive.enabled", "false")
    assert_job_matches_sql(spark, "extract_load", awkward)


def test_every_sql_file_belongs_to_a_job():
    sql_file_stems = {
        path.stem for path in Path(beatledger.__file__).parent.rglob("*.sql")
    }
    assert sql_file_stems == {*JOBS_WITH_SQL, "shared_terms"}
