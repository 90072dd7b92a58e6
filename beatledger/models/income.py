"""Estimate household income for ZIP codes where it is missing or cannot be parsed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    exp,
    lit,
    log,
    struct,
    substring,
)

from beatledger.functions.geo import grid_cell
from beatledger.functions.numbers import parse_dollar_amount, is_finite
from beatledger.models.training import (
    DECIMALS,
    TERM_SLOTS,
    ridge_regression,
    term_vectorizer,
    feature_terms,
    prepare_training_set,
)
from beatledger.plans.income.zones import read_zone_centres
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_table

# Census features used by the model, each with a baseline that is imputed for missing values.
_CENSUS_BASELINES = {
    "total_population": 1_000,
    "median_age": 36,
    "average_household_size": 3,
}

# Neighbourhoods are grid cells of about 20, 10, 5 and 3 km.
_CELLS_PER_DEGREE = (5, 11, 20, 33)

_PENALTY = 2.0

# Fallback estimate when there are no known incomes to train on.
PRIOR_INCOME = 50_000


def zip_income_estimate(
    spark: SparkSession,
    data: DataLocation,
    *,
    held_out_endings: Sequence[str] = ("0", "5"),
    term_slots: int = TERM_SLOTS,
) -> DataFrame:
    """Estimate household income for every census ZIP code from its census features and location.

    The model is a ridge regression on log income, with neighbourhood effects at several grid
    resolutions. ZIP codes ending in one of ``held_out_endings`` are excluded from training, so their
    ``known_income`` can be used to validate the estimates. If there are no incomes to train
    on, every ZIP code gets :data:`PRIOR_INCOME`.
    """
    is_held_out = substring("zip_code", -1, 1).isin(*held_out_endings)
    zones = materialize(_zone_features(spark, data).withColumn("held_out", is_held_out))
    training_zones = zones.filter(
        ~col("held_out") & (col("known_income") > 0) & is_finite("known_income")
    )
    examples, num_examples = prepare_training_set(
        training_zones.withColumn("label", log("known_income")),
        [math.log(PRIOR_INCOME)],
    )
    stages = [
        term_vectorizer(term_slots, "neighbourhoods"),
        VectorAssembler(
            inputCols=[*_CENSUS_BASELINES, "neighbourhoods"], outputCol="features"
        ),
        ridge_regression(_PENALTY / num_examples),
    ]
    predictions = Pipeline(stages=stages).fit(examples).transform(zones)
    estimate = F.round(exp("prediction"), DECIMALS).alias("estimated_income")
    return predictions.select("zip_code", "held_out", "known_income", estimate)


def _zone_features(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return ``known_income``, ``terms`` and each census feature's log ratio to its baseline, per census ZIP code."""
    log_ratios = (
        f"if({name} > 0, greatest(-3D, least(3D, ln({name} / {baseline}))), NULL) AS {name}"
        for name, baseline in _CENSUS_BASELINES.items()
    )
    combined = read_table(spark, data, "zip_census").selectExpr(
        "zip_code", "true AS in_census", *log_ratios
    )
    incomes = read_table(spark, data, "zip_income").select(
        "zip_code", parse_dollar_amount().alias("income")
    )
    centres = read_zone_centres(spark, data).select(
        "zip_code", struct("lat", "lon").alias("centre")
    )
    for source_df in (incomes, centres):
        combined = combined.unionByName(source_df, allowMissingColumns=True)
    zones = combined.groupBy("zip_code").agg(
        bool_or("in_census").alias("in_census"),
        avg("income").alias("known_income"),
        F.min("centre").alias("centre"),
        *(coalesce(avg(name), lit(0.0)).alias(name) for name in _CENSUS_BASELINES),
    )
    cells = {f"cell_{scale}": struct(*grid_cell(scale)) for scale in _CELLS_PER_DEGREE}
    return (
        zones.filter("in_census AND zip_code IS NOT NULL")
        .select("*", "centre.*")
        .withColumn("terms", feature_terms(**cells))
    )
