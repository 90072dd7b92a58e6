"""Test that the models outperform simple baselines on holdout data, without data leakage."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from beatledger.models.forecasts import hotspot_forecast, monthly_volume_forecast
from beatledger.models.income import zip_income_estimate
from beatledger.models.predictions import (
    closure_prediction,
    offence_from_mo_codes,
    victim_age_imputation,
)
from beatledger.models.rates import fit_poisson_regression, zip_crime_regression
from beatledger.models.themes import mo_themes
from beatledger.statements import with_shared_ctes
from tests.comparing import assert_same_rows, connect_duckdb, collect_tuples
from tests.made_up import write_tables


def run_query(data_dir, query: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).df()


def offence_mean_baseline(data_dir, target: str, offences: pd.Series) -> pd.Series:
    """Predict the 2010s mean of the target for each offence, falling back to that period's overall mean."""
    train_pdf = run_query(
        data_dir,
        f"SELECT crm_cd_desc, {target} AS y FROM incidents WHERE source_table = 'incidents_2010s'",
    )
    means = train_pdf.groupby(train_pdf.crm_cd_desc.fillna("(none)")).y.mean()
    return offences.fillna("(none)").map(means).fillna(train_pdf.y.mean())


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_closure_prediction_outperforms_offence_rate_baseline(spark, city):
    scored_pdf = closure_prediction(spark, city).toPandas()
    baseline_auc = area_under_curve(
        scored_pdf.solved,
        offence_mean_baseline(city, "is_solved::DOUBLE", scored_pdf.crm_cd_desc),
    )
    assert (
        area_under_curve(scored_pdf.solved, scored_pdf.solved_probability)
        >= baseline_auc + 0.01
    )
    assert scored_pdf.solved_probability.mean() == pytest.approx(
        scored_pdf.solved.mean(), abs=0.05
    )


def test_age_imputation_outperforms_offence_mean_baseline(spark, city):
    scored_pdf = (
        victim_age_imputation(spark, city)
        .where("vict_age BETWEEN 1 AND 110")
        .toPandas()
    )
    baseline = offence_mean_baseline(
        city,
        "if(vict_age BETWEEN 1 AND 110, vict_age::DOUBLE, NULL)",
        scored_pdf.crm_cd_desc,
    )
    assert (scored_pdf.estimated_age - scored_pdf.vict_age).abs().mean() <= 0.99 * (
        baseline - scored_pdf.vict_age
    ).abs().mean()


def test_offence_model_predicts_most_offences_from_mo_codes(spark, city):
    scored_pdf = (
        offence_from_mo_codes(spark, city).where("crm_cd_desc IS NOT NULL").toPandas()
    )
    assert (
        scored_pdf.predicted_offence
        == scored_pdf.crm_cd_desc.str.strip(" ").str.upper()
    ).mean() >= 0.5
    assert scored_pdf.groupby("mocodes").predicted_offence.nunique().max() == 1


@pytest.mark.parametrize(
    ("job", "model", "label", "valid"),
    [
        (
            closure_prediction,
            "closure_model",
            "status",
            "solved_probability BETWEEN 0 AND 1",
        ),
        (
            victim_age_imputation,
            "age_model",
            "vict_age",
            "estimated_age BETWEEN 1 AND 110",
        ),
        (
            offence_from_mo_codes,
            "offence_model",
            "crm_cd_desc",
            "predicted_offence IS NOT NULL",
        ),
    ],
)
def test_saved_model_scores_unlabelled_edge_case_rows(
    spark, awkward, awkward_rows, tmp_path, job, model, label, valid
):
    scored_df = job(spark, awkward, tmp_path)
    assert scored_df.where(valid).count() == scored_df.count() > 500
    unlabelled_rows = [{**row, label: None} for row in awkward_rows["incidents_2020s"]]
    rescored_df = job(
        spark,
        write_tables(tmp_path / "later", incidents_2020s=unlabelled_rows),
        model_path=f"{tmp_path}/{model}",
    )
    columns = ["dr_no", scored_df.columns[-1]]
    assert_same_rows(
        rescored_df.select(*columns), collect_tuples(scored_df.select(*columns))
    )


@pytest.mark.parametrize(
    ("job", "prior"),
    [
        (closure_prediction, 0.5),
        (victim_age_imputation, 36),
        (zip_income_estimate, 50_000),
        (offence_from_mo_codes, None),
    ],
)
def test_falls_back_to_prior_without_training_data(spark, tmp_path, job, prior):
    data_dir = write_tables(
        tmp_path,
        incidents_2020s=[{"mocodes": "0100"}],
        zip_census=[{"zip_code": "1", "median_age": 9.0}],
    )
    assert [row[-1] for row in job(spark, data_dir).collect()] == [prior]


def test_offence_model_handles_high_cardinality_labels(spark, tmp_path):
    rows = [
        {"crm_cd_desc": f"OFFENCE {i}", "mocodes": f"common {i}"} for i in range(1_200)
    ]
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=rows * 3 + rows[7:8],
        incidents_2020s=[*rows, rows[7] | {"mocodes": "new"}],
    )
    assert (
        offence_from_mo_codes(spark, data_dir)
        .where("predicted_offence = crm_cd_desc")
        .count()
        == 1_201
    )


def test_closure_model_handles_large_vocabulary(spark, tmp_path):
    rows = [
        {"mocodes": f"code{i}", "status": ["IC", "AA"][i % 2]} for i in range(5_000)
    ]
    scored_df = closure_prediction(
        spark, write_tables(tmp_path, incidents_2010s=rows * 4, incidents_2020s=rows)
    )
    assert scored_df.where("solved = (solved_probability > 0.5)").count() > 0.93 * len(
        rows
    )


def test_poisson_fit_satisfies_likelihood_equations(spark):
    rng = np.random.default_rng(4)
    features = np.column_stack(
        [np.ones(300), rng.normal(10, 1, 300), rng.uniform(0, 50, 300)]
    )
    exposure = rng.integers(1, 900, 300)
    counts = rng.poisson(exposure * np.exp(features @ [-2, -0.3, 0.02]))
    df = spark.createDataFrame(
        pd.DataFrame(
            {
                "count": counts,
                "exposure": exposure,
                "a": features[:, 1],
                "b": features[:, 2],
            }
        )
    )
    _, coefficients, std_errors, _ = zip(*fit_poisson_regression(df, ["a", "b"]))
    fitted = exposure * np.exp(features @ coefficients)
    assert features.T @ (counts - fitted) == pytest.approx(0, abs=1e-6)
    dispersion = np.sum((counts - fitted) ** 2 / fitted) / (300 - 3)
    assert np.square(std_errors) == pytest.approx(
        np.diag(np.linalg.inv(features.T * fitted @ features)) * dispersion
    )
    assert fit_poisson_regression(df.selectExpr("*", "2 * a AS c"), ["a", "c"]) == []
    assert (
        fit_poisson_regression(df.selectExpr("*", "double(count = 0) AS c"), ["a", "c"])
        == []
    )


def test_zip_regression_returns_one_row_per_term(spark, city):
    term_rows = zip_crime_regression(spark, city).collect()
    assert [row.term for row in term_rows] == [
        "intercept",
        "log_income",
        "median_age",
        "station_km",
    ]
    assert all(row.std_error > 0 and row.zones > 400 for row in term_rows)


def test_every_incident_with_mo_codes_has_theme_mix(spark, city):
    incidents_df = mo_themes(spark, city, passes=2).where("grain = 'incident'")
    assert incidents_df.where(
        "(theme_mix IS NOT NULL) != coalesce(mocodes RLIKE '[A-Za-z0-9_]', false)"
    ).isEmpty()


def test_volume_forecast_outperforms_seasonal_naive_baseline(spark, city):
    forecast_pdf = monthly_volume_forecast(spark, city).toPandas()
    monthly_query = "SELECT area, report_year, month(reported_at), count(*) FROM incidents GROUP BY ALL"
    counts = {
        row[:3]: row[3]
        for row in run_query(city, monthly_query).dropna().itertuples(index=False)
    }
    baseline, actual = (
        np.array(
            [
                counts.get((row.area, year, row.month_start.month), 0)
                for row in forecast_pdf.itertuples()
            ]
        )
        for year in (2024, 2025)
    )
    assert len(forecast_pdf) == 21 * 12 and list(forecast_pdf.actual) == list(actual)
    assert (
        np.abs(forecast_pdf.forecast - actual).mean()
        <= 0.95 * np.abs(baseline - actual).mean()
    )


def test_hotspot_forecast_is_comparable_to_historical_top_cells(spark, city):
    forecast_pdf = hotspot_forecast(spark, city).toPandas()
    cells_pdf = run_query(
        city,
        """
        SELECT floor(lat * 200)::BIGINT AS cell_y, floor(lon * 200)::BIGINT AS cell_x,
               count(*) FILTER (armed AND report_year < 2025) AS past,
               count(*) FILTER (armed AND report_year = 2025) AS truth
        FROM incidents WHERE located GROUP BY ALL
        """,
    ).sort_values(["past", "cell_y", "cell_x"], ascending=[False, True, True])
    assert len(forecast_pdf.merge(cells_pdf).query("actual == truth")) == 100
    assert forecast_pdf.actual.sum() >= 0.85 * cells_pdf.head(100).truth.sum()
    assert 0.5 <= forecast_pdf.actual.sum() / forecast_pdf.forecast.sum() <= 2


@pytest.mark.parametrize("job", [monthly_volume_forecast, hotspot_forecast])
def test_target_year_does_not_leak_into_forecasts(
    spark, awkward, awkward_rows, tmp_path, job
):
    tables_without_2020 = {
        name: [row for row in rows if "/2020 " not in (row.get("date_rptd") or "")]
        for name, rows in awkward_rows.items()
    }
    expected = collect_tuples(
        job(spark, write_tables(tmp_path, **tables_without_2020), year=2020).drop(
            "actual"
        )
    )
    assert expected and all(row[-1] >= 0 for row in expected)
    assert_same_rows(job(spark, awkward, year=2020).drop("actual"), expected)
    assert job(spark, awkward, year=2000).isEmpty()


def test_income_estimates_outperform_median_baseline(spark, city):
    labelled_pdf = (
        zip_income_estimate(spark, city).where("known_income IS NOT NULL").toPandas()
    )
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    train_median = labelled_pdf[~labelled_pdf.held_out].known_income.median()
    median_abs_error = (
        (holdout_pdf.estimated_income - holdout_pdf.known_income).abs().median()
    )
    assert (
        median_abs_error
        <= 0.85 * (train_median - holdout_pdf.known_income).abs().median()
    )


def test_holdout_incomes_do_not_leak_into_estimates(
    spark, awkward, awkward_rows, tmp_path
):
    train_rows = [
        row
        for row in awkward_rows["zip_income"]
        if not (row["zip_code"] or "").endswith(("0", "5"))
    ]
    train_dir = write_tables(tmp_path, **{**awkward_rows, "zip_income": train_rows})
    expected = collect_tuples(
        zip_income_estimate(spark, train_dir).select("zip_code", "estimated_income")
    )
    assert {row[0] for row in expected} == {
        row["zip_code"] for row in awkward_rows["zip_census"]
    } - {None}
    assert all(0 < row[1] < 10**6 for row in expected)
    assert_same_rows(
        zip_income_estimate(spark, awkward).select("zip_code", "estimated_income"),
        expected,
    )


def test_theme_model_recovers_synthetic_themes(spark, tmp_path):
    rng = random.Random(10)
    codes_by_area = {
        name: [f"{name[0]}{i}" for i in range(6)] for name in ("North", "South", "West")
    }
    rows = [
        {"area_name": name, "mocodes": " ".join(rng.sample(codes_by_area[name], 4))}
        for name in list(codes_by_area) * 150
    ]
    uncoded_rows = [
        {"area_name": None, "mocodes": None},
        {"area_name": "North", "mocodes": "-"},
    ]
    data_dir = write_tables(
        tmp_path,
        incidents_2010s=rows,
        incidents_2020s=uncoded_rows,
        mo_codes=[{"code_line": "N0 Climbed in"}],
    )
    result_rows = mo_themes(spark, data_dir, tmp_path, themes=3).collect()

    areas = {row.area_name: row for row in result_rows if row.grain == "area"}
    assert len(result_rows) == len(rows) + len(uncoded_rows) + len(areas)
    assert areas.pop(None).theme_mix is None
    assert sorted(row.main_theme for row in areas.values()) == [1, 2, 3]
    assert all(
        max(row.theme_mix) > 0.8 and sum(row.theme_mix) == pytest.approx(1)
        for row in areas.values()
    )
    top_codes_df = spark.read.parquet(f"{tmp_path}/mo_themes/theme_codes").where(
        "weight > 0.1 AND description IS NOT NULL"
    )
    assert_same_rows(
        top_codes_df.drop("weight"), [(areas["North"].main_theme, "N0", "Climbed in")]
    )
