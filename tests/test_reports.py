"""Test the standard reports end to end on a synthetic dataset small enough to verify by hand."""

from __future__ import annotations

import ast
import csv
import json
from pathlib import Path

import pytest

from beatledger import cli
from beatledger.plans.all_reports import run_all_reports
from beatledger.plans.closure.ranking import (
    closure_rate_ordinal,
    closure_rate_rank,
    closure_rate_rank_sql,
)
from beatledger.plans.income.per_person import (
    income_per_person,
    income_per_person_csv,
    income_per_person_sorted,
)
from beatledger.plans.ingest.convert import DEFAULT_MANIFEST, convert_datasets
from beatledger.plans.ingest.exports import case_lines_export, incidents_by_age_export
from beatledger.plans.stations.nearest import (
    nearest_station_stats,
    nearest_station_stats_csv,
    nearest_stations_by_measure,
)
from beatledger.plans.victims.age_bands import (
    age_band_counts,
    age_band_counts_by_offence,
    age_band_counts_udf,
)
from tests.comparing import assert_same_rows, read_report_lines, collect_tuples

KM_PER_DEGREE = 111.19492664455873

SOURCE_FILES = {
    "incidents_2010s.csv": """\
DR_NO,Date Rptd,AREA ,AREA NAME,Crm Cd Desc,Mocodes,Vict Age,Status,LAT,LON
1,03/04/2015 12:00:00 AM,1,Larkfen,AGGRAVATED ASSAULT,0100,17,AA,0,1
2,03/04/2015 01:30:00 PM,2,Tinker's Rise,AGGRAVATED ASSAULT,0100,30,IC,0,0
3,03/05/2015 01:30:00 PM,2,Tinker's Rise,"AGGRAVATED ASSAULT, ""ARMED\"\"",0200 0300,64,,1,0
4,03/06/2015 01:30:00 PM,3,Alderwick,aggravated assault,0100,40,CC,0,2
""",
    "incidents_2020s.csv": """\
DR_NO,Date Rptd,AREA,AREA NAME,Crm Cd Desc,Mocodes,Vict Age,Status,LON,LAT
4,03/06/2015 01:30:00 PM,3,Alderwick,THEFT,0100,40,AO,5,0
5,junk,1,Larkfen,AGGRAVATED ASSAULT,0100,,IC,1,
""",
    "stations.csv": "X,Y,FID,DIVISION\n2,0,1,EAST\n0,0,2,WEST\n50,50,3,FAR\n",
    "zip_census.csv": "Zip Code,Average Household Size\n9,2\n00501,2.5\n10000,4\n20000,0\n,2\n",
    "zip_income.csv": 'Zip Code,Estimated Median Income\n9,$10\n00501,"$60,000"\n501,$1\n10000,---\n20000,$1\n,$1\n',
    "mo_codes.txt": "0100 Handgun shown\n\n0200 WEAPON\n0300\n",
}
STATION_TOTALS = [("EAST", KM_PER_DEGREE / 2, 2), ("WEST", KM_PER_DEGREE, 1)]


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> Path:
    source_dir = tmp_path_factory.mktemp("sources")
    for name, content in SOURCE_FILES.items():
        (source_dir / name).write_text(content)
    return source_dir


@pytest.fixture(scope="module")
def converted(spark, sources, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("converted")
    convert_datasets(spark, sources, output_dir)
    return output_dir


def test_conversion_preserves_headers_leading_zeros_and_full_descriptions(
    spark, converted
):
    assert ("AREA ", "int") in spark.read.parquet(
        f"{converted}/incidents_2010s.parquet"
    ).dtypes
    assert ("00501", 2.5) in collect_tuples(
        spark.read.parquet(f"{converted}/zip_census.parquet")
    )
    codebook = [
        ("0100", "Handgun shown"),
        ("", None),
        ("0200", "WEAPON"),
        ("0300", None),
    ]
    assert (
        collect_tuples(spark.read.parquet(f"{converted}/mo_codes.parquet")) == codebook
    )


def test_conversion_overwrites_output_and_optionally_infers_schema(
    spark, sources, tmp_path
):
    manifest = {"Census": "zip_census.csv"}
    for infer_types, zip_type in ((False, "string"), (True, "int")):
        profile_df = convert_datasets(
            spark, sources, tmp_path, manifest=manifest, infer_types=infer_types
        )
        expected = [
            ("Zip Code", zip_type, 5, 1, 4),
            ("Average Household Size", "double", 5, 0, 4),
        ]
        assert_same_rows(profile_df, [("zip_census", *row) for row in expected])


def test_age_band_reports(spark, converted, tmp_path):
    age_band_counts(spark, converted, tmp_path, "a")
    expected_lines = [
        "('Adults: 25-64', 2)",
        "('Children < 18', 1)",
        "('Elderly > 65', 1)",
    ]
    assert read_report_lines(tmp_path / "age_band_counts_a") == expected_lines
    age_band_counts_by_offence(spark, converted, tmp_path, "a")
    assert read_report_lines(tmp_path / "age_band_counts_by_offence_a") == [
        "Crime Description,Victim Age Group,Count",
        "AGGRAVATED ASSAULT,Adults: 25-64,1",
        "AGGRAVATED ASSAULT,Children < 18,1",
        "AGGRAVATED ASSAULT,Elderly > 65,1",
        '"AGGRAVATED ASSAULT, ""ARMED""",Adults: 25-64,1',
    ]


def test_classifier_udf_receives_integer_ages_and_none(spark, converted):
    result_df = age_band_counts_udf(spark, converted, classifier=lambda age: repr(age))
    assert {row.age_group for row in result_df.collect()} == {"17", "30", "64", "None"}


@pytest.mark.parametrize("job", [closure_rate_rank, closure_rate_rank_sql])
def test_tied_areas_share_rank_and_rerun_overwrites_report(
    spark, converted, tmp_path, job
):
    job(spark, converted, tmp_path, "a", open_statuses=["AA"])
    job(spark, converted, tmp_path, "a")
    assert read_report_lines(tmp_path / f"{job.__name__}_a") == [
        "Year,AREA NAME,Solved_Rate,Rank",
        ",Larkfen,0.0,1",
        "2015,Larkfen,1.0,1",
        "2015,Alderwick,0.5,2",
        "2015,Tinker's Rise,0.5,2",
    ]


def test_ordinal_rank_breaks_ties_by_area_name(spark, converted, tmp_path):
    closure_rate_ordinal(spark, converted, tmp_path, "a")
    assert read_report_lines(tmp_path / "closure_rate_ordinal_a") == [
        "(None, 'Larkfen', 0.0, 1)",
        "(2015, 'Larkfen', 1.0, 1)",
        "(2015, 'Alderwick', 0.5, 2)",
        '(2015, "Tinker\'s Rise", 0.5, 3)',
    ]


def test_income_reports_agree_between_csv_and_parquet(
    spark, sources, converted, tmp_path
):
    expected = [("00501", 24000.0), ("10000", None), ("9", 5.0)]
    assert (
        collect_tuples(income_per_person_sorted(spark, converted, tmp_path, "a"))
        == expected
    )
    assert read_report_lines(tmp_path / "income_per_person_sorted_a") == list(
        map(repr, expected)
    )
    assert_same_rows(income_per_person_csv(spark, sources, tmp_path, "a"), expected)
    assert (
        read_report_lines(tmp_path / "income_per_person_csv_a")[0]
        == "zip,income_per_person"
    )


def test_station_reports_agree_between_csv_and_parquet(
    spark, sources, converted, tmp_path
):
    assert_same_rows(nearest_station_stats(spark, converted), STATION_TOTALS)
    assert_same_rows(
        nearest_station_stats_csv(spark, sources, tmp_path, "a"), STATION_TOTALS
    )
    header, *rows = csv.reader(
        read_report_lines(tmp_path / "nearest_station_stats_csv_a")
    )
    assert header == ["division", "average_crime_distance", "incident_count"]
    assert [row[0] for row in rows] == ["EAST", "WEST"]


def test_unmatched_keywords_return_no_rows(spark, converted):
    assert nearest_station_stats(spark, converted, keywords=["slingshot"]).isEmpty()


def test_python_distance_function_never_receives_null(spark, converted):
    def chebyshev_distance(lat: float, lon: float, y: float, x: float) -> float:
        return max(abs(lat - y), abs(lon - x))

    result_df = nearest_stations_by_measure(
        spark, converted, measure=chebyshev_distance
    )
    assert_same_rows(result_df, [("EAST", 2, 0.5, 1.0), ("WEST", 1, 1.0, 1.0)])


@pytest.mark.parametrize(
    "job",
    [
        age_band_counts,
        age_band_counts_by_offence,
        age_band_counts_udf,
        closure_rate_ordinal,
        income_per_person,
        income_per_person_csv,
        income_per_person_sorted,
        nearest_station_stats,
        nearest_station_stats_csv,
    ],
)
def test_existing_run_is_not_overwritten(spark, converted, tmp_path, job):
    (tmp_path / f"{job.__name__}_a").mkdir()
    with pytest.raises(FileExistsError):
        job(spark, converted, tmp_path, "a")


def test_interrupted_run_resumes_and_rewrites_partial_report(spark, sources, tmp_path):
    stages = []

    def interrupt_after_three_stages(stage: str) -> None:
        stages.append(stage)
        if len(stages) == 3:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_all_reports(
            spark, sources, tmp_path, "a", on_stage=interrupt_after_three_stages
        )
    (tmp_path / "income_per_person_a").mkdir()
    (tmp_path / "income_per_person_a" / "part-0.csv").write_text(
        "zip,income_per_person\n1,1000000\n"
    )
    expected = [
        ("age_band_counts", 3, 4.0),
        ("closure_rate_rank", 4, 2.0),
        ("income_per_person", 3, 24005.0),
        ("nearest_station_stats", 2, 3.0),
    ]
    for _ in range(2):
        assert_same_rows(
            run_all_reports(spark, sources, tmp_path, "a", on_stage=stages.append),
            expected,
        )
    assert stages == ["convert_datasets", *(row[0] for row in expected)]


def test_missing_source_fails_before_writing_output(spark, sources, tmp_path):
    with pytest.raises(FileNotFoundError, match="lost.txt"):
        run_all_reports(
            spark,
            sources,
            tmp_path,
            "a",
            manifest={**DEFAULT_MANIFEST, "mo_codes": "lost.txt"},
        )
    assert not list(tmp_path.iterdir())


def test_age_export_preserves_order_across_part_files(spark, awkward, tmp_path):
    def read_export() -> tuple[int, list[int]]:
        part_files = sorted(tmp_path.glob("incidents_by_age/part-*"))
        file_lines = (
            file.read_text("utf-8").splitlines(keepends=True) for file in part_files
        )
        return len(part_files), [
            int(row["row_no"]) for lines in file_lines for row in csv.DictReader(lines)
        ]

    expected = list(
        range(1, incidents_by_age_export(spark, awkward, tmp_path).count() + 1)
    )
    file_count, row_numbers = read_export()
    assert file_count > 1 and row_numbers == expected
    with pytest.raises(FileExistsError):
        incidents_by_age_export(spark, awkward, tmp_path)
    incidents_by_age_export(spark, awkward, tmp_path, single_file=True, replace=True)
    assert read_export() == (1, expected)


def test_exported_case_lines_parse_as_tuples(spark, converted):
    records = [
        ast.literal_eval(row.line)
        for row in case_lines_export(spark, converted).collect()
    ]
    assert len(records) == 6 and (3, "Tinker's Rise", None) in records


def test_cli_passes_options_to_job(
    spark, sources, converted, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "manifest.json").write_text(json.dumps({"Codes": "mo_codes.txt"}))
    for command in (
        f"convert_datasets --input-dir {sources} --output-dir {tmp_path} --manifest {tmp_path}/manifest.json",
        f"parse_codebook --tables mo_codes={tmp_path}/mo_codes.parquet --keywords shown --save {tmp_path}/out",
    ):
        cli.main(command.split())
    assert "Handgun shown" in capsys.readouterr().out
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out").filter("is_weapon")
    ) == [("0100", "Handgun shown", True)]
