"""Shared model training helpers. A row's features are in ``terms``, an array of strings like ``area=7``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, lit

from beatledger.functions import ColumnOrName, as_column
from beatledger.scratch import materialize
from beatledger.sources.folders import output_path
from beatledger.sources.tables import create_local_df

# Default number of slots for feature hashing, which keeps model size independent of the data size.
TERM_SLOTS = 1 << 16

# Estimates are rounded to this many decimal places. Further digits depend on task completion order.
DECIMALS = 4


def feature_terms(**features: ColumnOrName) -> Column:
    """Build an array with one ``name=value`` term per feature; null is treated as its own category."""
    pairs = (
        (lit(name), as_column(value).cast("string")) for name, value in features.items()
    )
    return array(*(concat_ws("=", *pair) for pair in pairs))


def term_vectorizer(n_features: int, output_col: str = "features") -> HashingTF:
    """Return a pipeline stage that hashes ``terms`` into a binary feature vector."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, binary=True, numFeatures=n_features
    )


def ridge_regression(reg_param: float) -> LinearRegression:
    """Return a ridge regression estimator for ``label``, using L-BFGS to support any number of features."""
    return LinearRegression(
        solver="l-bfgs", regParam=reg_param, standardization=False, maxIter=30, tol=1e-5
    )


def prepare_training_set(
    df: DataFrame, prior_labels: Sequence[float]
) -> tuple[DataFrame, int]:
    """Materialize the training set for iterative fitting and return it with its row count.

    An empty input falls back to one placeholder row per prior label, with no terms and zeros elsewhere.
    """
    df = materialize(df)
    n_rows = df.count()
    if n_rows:
        return df, n_rows
    priors = [
        [{"terms": [], "label": label}.get(name, 0) for name in df.columns]
        for label in prior_labels
    ]
    return create_local_df(
        df.sparkSession, priors, df.schema.toNullable().toDDL()
    ), len(priors)


def save_model(
    spark: SparkSession, model: PipelineModel, output_dir: str | None, name: str
) -> str:
    """Save a model to ``<output_dir>/<name>``, overwriting any existing one, and return the path."""
    path = output_path(spark, output_dir, name)
    model.write().overwrite().save(path)
    return path
