"""Helpers that materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from beatledger.session import default_settings, is_local

# Lets Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="beatledger-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/beatledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(rows.sparkSession)
    # Re-alias the columns: a checkpoint keeps their expression IDs, which can make a join to its source ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_parquet_at(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory, clean up the query's shuffle files, and read the result back."""
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for large results: Parquet provides compression, size statistics and column pruning."""
    return materialize_parquet_at(rows, new_scratch_path(rows.sparkSession))
