"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from beatledger.plans.drilldown.rows import offence_victims
from beatledger.plans.inputs import read_located_incidents, read_codes, read_stations
from beatledger.plans.methods.codebook import incidents_with_codes
from beatledger.plans.quality.audits import stratified_incident_sample
from beatledger.plans.stations.nearest import assign_weapon_reports
from beatledger.sources.tables import read_incidents


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_name}", plan, re.MULTILINE))


def test_offence_victims_uses_predicate_pushdown_and_column_pruning(
    spark, awkward, capsys
):
    plan = explain_plan(offence_victims(spark, awkward), capsys)
    assert plan.count("StringContains(crm_cd_desc,AGGRAVATED ASSAULT)") == 2
    assert (
        plan.count("ReadSchema: struct<dr_no:bigint,crm_cd_desc:string,vict_age:int>")
        == 2
    )


def test_filtering_by_codes_needs_no_join_or_shuffle(spark, awkward, capsys):
    plan = explain_plan(incidents_with_codes(spark, awkward), capsys)
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Join")) == (
        0,
        0,
    )


def test_station_assignment_uses_one_shuffle_and_no_join_or_python_udf(
    spark, awkward, capsys
):
    stations = read_stations(spark, awkward)
    weapon_codes = read_codes(spark, awkward, ["gun"])
    plan = explain_plan(
        assign_weapon_reports(read_incidents(spark, awkward), stations, weapon_codes),
        capsys,
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Join"),
        count_plan_nodes(plan, "Python"),
    ) == (1, 0, 0)
    assert (
        "ReadSchema: struct<dr_no:bigint,mocodes:string,lat:double,lon:double>" in plan
    )


def test_distance_filter_does_not_duplicate_search_expression(spark, awkward, capsys):
    assigned_df = read_stations(spark, awkward).nearest(
        read_located_incidents(spark, awkward)
    )
    assert (
        explain_plan(assigned_df.filter("distance_km < 2"), capsys).count(
            "array_position("
        )
        == 1
    )


def test_stratified_sample_applies_window_group_limit_before_shuffle(
    spark, awkward, capsys
):
    assert (
        count_plan_nodes(
            explain_plan(stratified_incident_sample(spark, awkward), capsys),
            "WindowGroupLimit",
        )
        == 2
    )
