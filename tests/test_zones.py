"""Tests that ZIP code jobs return the same rows and shuffle few locations when the zones cannot be broadcast."""

from __future__ import annotations

import pytest

from beatledger.models.rates import zip_crime_regression
from beatledger.operators import site_tree
from beatledger.plans.income.zones import income_decile_crime
from beatledger.plans.inputs import read_located_incidents
from tests.comparing import assert_same_rows, collect_tuples


@pytest.mark.parametrize("job", [zip_crime_regression, income_decile_crime])
def test_grid_traversal_shuffles_few_locations_without_broadcast(
    spark, city, monkeypatch, settings, job
):
    expected = collect_tuples(job(spark, city))
    frontiers = []

    def spy_open_cubes(frontier, *args, open_cubes=site_tree._open_cubes):
        frontiers.append(frontier)
        return open_cubes(frontier, *args)

    monkeypatch.setattr(site_tree, "_open_cubes", spy_open_cubes)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(job(spark, city), expected)
    assert (
        frontiers[0].count()
        < read_located_incidents(spark, city).select("lat", "lon").distinct().count()
        / 5
    )
