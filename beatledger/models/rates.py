"""Poisson regression of per-capita incident rates across ZIP codes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, stddev_pop

from beatledger.functions.numbers import is_finite
from beatledger.plans.income.zones import zip_crime_rates, read_zone_centres
from beatledger.plans.inputs import read_stations
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, create_local_df, read_table

_MAX_STEPS = 60
_TOLERANCE = 1e-9

# The information matrix is treated as singular above this condition number.
_MAX_CONDITION_NUMBER = 1e12


def fit_poisson_regression(
    df: DataFrame, features: Sequence[str]
) -> list[tuple[str, float, float, int]]:
    """Fit ``count`` given ``exposure`` and return (term, coefficient, standard error, row count) tuples.

    Each Newton iteration runs one aggregation over standardised features. Standard errors are scaled by the Pearson
    dispersion. Returns an empty list if there is no unique finite fit or there are no residual degrees of freedom.
    """
    moments = (array(*map(agg_func, features)) for agg_func in (avg, stddev_pop))
    n_rows, rate, means, stddevs = df.agg(
        count("*"), F.sum("count") / F.sum("exposure"), *moments
    ).first()
    terms = ["intercept", *features]
    if (
        n_rows <= len(terms)
        or not rate
        or not all(np.array(stddevs) > 1e-12 * np.abs(means))
    ):
        return []
    inputs = [
        "1D",
        *(
            f"(({name} - {mean!r}D) / {stddev!r}D)"
            for name, mean, stddev in zip(features, means, stddevs)
        ),
    ]
    agg_exprs = [
        "sum(count * eta - fitted)",
        "sum(pow(count - fitted, 2) / fitted)",
        f"array({', '.join(f'sum((count - fitted) * {x})' for x in inputs)})",
        f"array({', '.join(f'sum(fitted * {x} * {y})' for x in inputs for y in inputs)})",
    ]
    unscale = np.diag([1, *(1 / np.array(stddevs))])
    unscale[0, 1:] = -np.array(means) / stddevs

    coefs, step, best_loglik = (
        np.append(np.log(rate), np.zeros(len(features))),
        np.zeros(len(terms)),
        -np.inf,
    )
    for _ in range(_MAX_STEPS):
        eta = " + ".join(
            f"{coef!r}D * {x}" for coef, x in zip((coefs + step).tolist(), inputs)
        )
        fitted = df.withColumn("eta", expr(eta)).withColumn(
            "fitted", expr("exposure * exp(greatest(eta, -700D))")
        )
        loglik, chi_square, gradient, information = fitted.selectExpr(
            *agg_exprs
        ).first()
        if not loglik >= best_loglik - _TOLERANCE * abs(best_loglik):
            step /= 2
            continue
        coefs, best_loglik, information = (
            coefs + step,
            loglik,
            np.reshape(information, (len(terms), -1)),
        )
        if np.linalg.cond(information) > _MAX_CONDITION_NUMBER:
            break
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < _TOLERANCE:
            variances = np.diag(unscale @ np.linalg.inv(information) @ unscale.T)
            std_errors = np.sqrt(variances * chi_square / (n_rows - len(terms)))
            return [
                (*term, n_rows)
                for term in zip(
                    terms, (unscale @ (coefs + step)).tolist(), std_errors.tolist()
                )
            ]
    return []


def zip_crime_regression(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Regress each ZIP code's incidents per resident on income, median age and distance to the nearest station.

    A coefficient is the change in log rate per unit of its term, holding the other terms constant.
    ZIP codes need a population, a positive income and a median age; those with no incidents are included.
    """
    census = read_table(spark, data, "zip_census").filter(
        (col("median_age") > 0) & is_finite("median_age")
    )
    distances = read_stations(spark, data).nearest(read_zone_centres(spark, data))
    zones = (
        zip_crime_rates(spark, data)
        .filter(
            col("population").isNotNull()
            & (col("income_per_person") > 0)
            & is_finite("income_per_person")
        )
        .selectExpr(
            "zip_code",
            "incidents AS count",
            "population AS exposure",
            "ln(income_per_person) AS log_income",
        )
        .join(
            census.groupBy("zip_code").agg(avg("median_age").alias("median_age")),
            "zip_code",
        )
        .join(
            distances.groupBy("zip_code").agg(F.min("distance_km").alias("station_km")),
            "zip_code",
        )
    )
    fit = fit_poisson_regression(
        materialize(zones), ["log_income", "median_age", "station_km"]
    )
    return create_local_df(
        spark, fit, "term string, coefficient double, std_error double, zones bigint"
    )
