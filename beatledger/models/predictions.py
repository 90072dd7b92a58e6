"""Models that are trained on the earlier period and score every row of the current period.

Each job saves its model and reloads it for scoring. Pass the ``model_path`` of a previous run to
skip training. Training uses all rows, terms and classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    floor,
    lit,
    log,
    min_by,
    posexplode,
    size,
    xxhash64,
)

from beatledger.functions import evaluate_once
from beatledger.functions.ages import MAX_VALID_AGE, MIN_VALID_AGE, valid_age_or_null
from beatledger.functions.cases import is_solved
from beatledger.functions.codes import token_set
from beatledger.functions.text import normalize_name
from beatledger.models.offence_scores import most_likely_offences
from beatledger.models.training import (
    DECIMALS,
    TERM_SLOTS,
    ridge_regression,
    save_model,
    term_vectorizer,
    feature_terms,
    prepare_training_set,
)
from beatledger.operators.joins import broadcast_or_salted_join, ensure_min_partitions
from beatledger.operators.ordering import number_rows
from beatledger.scratch import materialize, materialize_parquet
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import CURRENT_PERIOD, EARLIER_PERIOD
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_table

# Ridge penalties, divided by the training set size so that they weaken as it grows but still shrink rare terms.
_CLOSURE_PENALTY = 4.0
_AGE_PENALTY = 100.0

# Fallback estimate when there are no known ages to train on.
PRIOR_AGE = 36

# Additive smoothing applied to the count of every (code, offence) pair.
_OFFENCE_SMOOTHING = 0.1

# Log-probabilities are stored as integer multiples of this unit, so that their sums do not depend on row order.
_LOG_UNIT = 1e-6


def _read_period_incidents(
    spark: SparkSession, data: DataLocation, table: str
) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data, table).drop("date_rptd", "area_name", "lat", "lon")
    )


def _case_terms(**extra_features: Column) -> Column:
    return concat(
        feature_terms(
            offence=normalize_name("crm_cd_desc"), area="area", **extra_features
        ),
        token_set(),
    ).alias("terms")


def _closure_terms() -> Column:
    return _case_terms(decade=floor(valid_age_or_null() / 10))


def fit_closure_model(
    incidents: DataFrame, term_slots: int = TERM_SLOTS
) -> PipelineModel:
    """Fit a logistic regression that predicts whether a case is solved from offence, area, victim age and method codes."""
    labelled = incidents.select(
        _closure_terms(), is_solved().cast("double").alias("label")
    )
    examples, num_examples = prepare_training_set(labelled, prior_labels=[0, 1])
    regression = LogisticRegression(
        family="binomial",
        regParam=_CLOSURE_PENALTY / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[term_vectorizer(term_slots), regression]).fit(examples)


def closure_prediction(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    term_slots: int = TERM_SLOTS,
) -> DataFrame:
    """Predict the probability that each current-period case is solved, alongside the actual outcome.

    If the training set is empty, every case gets 0.5.
    """
    if model_path is None:
        fitted_model = fit_closure_model(
            _read_period_incidents(spark, data, EARLIER_PERIOD), term_slots
        )
        model_path = save_model(spark, fitted_model, output_dir, "closure_model")
    model = PipelineModel.load(model_path)
    scored = model.transform(
        _read_period_incidents(spark, data, CURRENT_PERIOD).select(
            "*", _closure_terms()
        )
    )
    probability = F.round(vector_to_array(col("probability"))[1], DECIMALS).alias(
        "solved_probability"
    )
    return scored.select(
        "dr_no", "crm_cd_desc", is_solved().alias("solved"), probability
    )


def fit_age_model(incidents: DataFrame, term_slots: int = TERM_SLOTS) -> PipelineModel:
    """Fit a ridge regression of known victim ages on offence, area and method codes."""
    labelled = incidents.select(
        _case_terms(), valid_age_or_null().alias("label")
    ).filter("label IS NOT NULL")
    examples, num_examples = prepare_training_set(labelled, prior_labels=[PRIOR_AGE])
    regression = ridge_regression(_AGE_PENALTY / num_examples)
    return Pipeline(stages=[term_vectorizer(term_slots), regression]).fit(examples)


def victim_age_imputation(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    term_slots: int = TERM_SLOTS,
) -> DataFrame:
    """Estimate victim ages, so that victims of unknown age need not be counted as children or elderly.

    If there are no known ages to train on, every victim gets :data:`PRIOR_AGE`.
    """
    if model_path is None:
        fitted_model = fit_age_model(
            _read_period_incidents(spark, data, EARLIER_PERIOD), term_slots
        )
        model_path = save_model(spark, fitted_model, output_dir, "age_model")
    model = PipelineModel.load(model_path)
    scored = model.transform(
        _read_period_incidents(spark, data, CURRENT_PERIOD).select("*", _case_terms())
    )
    estimate = f"greatest({MIN_VALID_AGE}D, least({MAX_VALID_AGE}D, round(prediction, {DECIMALS}))) AS estimated_age"
    return scored.selectExpr("dr_no", "crm_cd_desc", "vict_age", estimate)


def _filter_with_code_terms(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("terms", evaluate_once(token_set())).filter(
        size("terms") > 0
    )


def fit_offence_model(incidents: DataFrame, path: str) -> None:
    """Fit and save a naive Bayes classifier that predicts the trimmed, upper-cased offence from the set of method codes.

    The model is stored as two tables, so it scales to any number of offences and codes. An offence's score is its
    ``prior``, plus ``per_token`` for every code in the report, plus the ``bonus`` of each code seen with that offence.
    """
    labelled = _filter_with_code_terms(incidents.filter("crm_cd_desc IS NOT NULL"))
    offence_tokens = labelled.select(
        normalize_name("crm_cd_desc").alias("offence"),
        posexplode("terms").alias("place", "token"),
    )
    counts = materialize(
        offence_tokens.groupBy("offence", "token").agg(
            expr("count(*) AS uses"), expr("count_if(place = 0) AS rows")
        )
    )
    vocab_size = counts.select("token").distinct().count()

    def fixed_point_log(value: Column) -> Column:
        return F.round(log(value) / _LOG_UNIT).cast("bigint")

    offences = counts.groupBy("offence").agg(
        fixed_point_log(F.sum("rows")).alias("prior"),
        fixed_point_log(1 / (F.sum("uses") / _OFFENCE_SMOOTHING + vocab_size)).alias(
            "per_token"
        ),
    )
    offences = write_table(
        number_rows(offences, [desc("prior"), "offence"], "offence_no"),
        f"{path}/offences",
    )
    bonus = fixed_point_log(1 + col("uses") / _OFFENCE_SMOOTHING).alias("bonus")
    weights = broadcast_or_salted_join(counts, offences, ["offence"]).select(
        "token", "offence_no", "prior", "per_token", bonus
    )
    write_table(weights, f"{path}/weights")


def offence_from_mo_codes(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the offence for each report that has method codes, to impute or validate its description.

    The prediction is the most likely offence seen with any of the codes, falling back to the most frequent
    offence. It is null only if the training set was empty.
    """
    if model_path is None:
        model_path = output_path(spark, output_dir, "offence_model")
        fit_offence_model(
            _read_period_incidents(spark, data, EARLIER_PERIOD), model_path
        )
    offences, weights = (
        spark.read.parquet(f"{model_path}/{table}") for table in ("offences", "weights")
    )
    reports = _filter_with_code_terms(
        _read_period_incidents(spark, data, CURRENT_PERIOD)
    ).withColumn("code_set", xxhash64("terms"))
    predictions = most_likely_offences(
        materialize_parquet(reports.select("code_set", "terms").distinct()),
        offences,
        weights,
    )
    most_frequent = offences.agg(min_by("offence", "offence_no")).first()[0]
    predicted_offence = coalesce("offence", lit(most_frequent)).alias(
        "predicted_offence"
    )
    offence_lookup = materialize_parquet(
        broadcast_or_salted_join(predictions, offences, ["offence_no"]).select(
            "code_set", "offence"
        )
    )
    return broadcast_or_salted_join(
        reports, offence_lookup, ["code_set"], "left"
    ).select("dr_no", "mocodes", "crm_cd_desc", predicted_offence)
