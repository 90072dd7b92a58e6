"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle, and only by
input size. Most joins here have an aggregate on one side or fan out, so hot keys are detected and
salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from beatledger.functions import exact_column
from beatledger.scratch import materialize
from beatledger.session import (
    get_broadcast_threshold,
    get_parallelism,
    run_concurrently,
)

# A key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = 100_000

# The hot-key threshold for many-to-many joins, where each row may have many matches.
HOT_MULTIPLYING_ROWS = 2_000

# Only the most frequent keys are salted. Any other key then holds less than a thousandth of the rows.
MAX_HOT_KEYS = 1_000

# Key frequencies are estimated from a sample that contains about this many rows of a key at the threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 32


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return (
            sum(_value_bytes(value[field.name], field.dataType) for field in data_type)
            + 16
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return coalesce(octet_length(value.cast("string")), lit(0)).cast("bigint") + 16
    return 8


def fits_broadcast(rows: DataFrame, copies: float = 1) -> bool:
    """Return whether the given number of ``copies`` of the rows fits within the session's broadcast threshold.

    Spark's size estimate is unreliable after a filter, join or explode, so this reads the rows, stopping once
    there are more than could fit.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold < 0:
        return False
    row_bytes = sum(
        _value_bytes(exact_column(field.name), field.dataType) for field in rows.schema
    )
    max_rows = int(threshold / copies / _ROW_OVERHEAD_BYTES)
    row_sizes = rows.select(lit(row_bytes + _ROW_OVERHEAD_BYTES)).take(max_rows + 1)
    return sum(row[0] for row in row_sizes) * copies <= threshold


def hot_key_pieces(
    rows: DataFrame, keys: Sequence[str], hot_rows: int
) -> Column | None:
    """Build an expression over ``keys`` that gives each key's number of salt buckets, 1 unless it is hot.

    Returns ``None`` if no key is hot. The estimate affects only partitioning, never the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_hash = xxhash64(*keys)
    key_counts = (
        rows.select(key_hash.alias("digest"))
        .sample(fraction, seed=1)
        .groupBy("digest")
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") >= hot_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    max_salts = 4 * get_parallelism(rows.sparkSession)
    entries = (
        f"{key}L, {min(max_salts, math.ceil(2 * count / fraction / hot_rows))}"
        for key, count in hot_keys
    )
    return coalesce(
        try_element_at(expr(f"map({', '.join(entries)})"), key_hash), lit(1)
    )


def is_hot_key(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot values of a column, or ``None`` if it has none."""
    num_salts = hot_key_pieces(rows, [key], HOT_KEY_ROWS)
    return None if num_salts is None else num_salts > 1


def _salt_and_replicate(
    rows: DataFrame, other_side: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition id spreads duplicate rows too and, unlike a random salt, is stable across retries.
    salt = pmod(
        F.hash(spark_partition_id(), *map(exact_column, rows.columns)), num_salts
    )
    salted = rows.withColumn(salt_col, when(num_salts > 1, salt).otherwise(0))
    return salted, other_side.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``left`` and replicating the matching rows of ``right``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Inner joins may set ``many_to_many``,
    which uses a much lower hot-key threshold and also salts the hot keys of ``right``. Detecting hot keys
    takes an extra pass, so the inputs should be scans or materialized.
    """
    if how != "inner" and (
        many_to_many or how not in ("left", "left_semi", "left_anti")
    ):
        raise ValueError(f"This {how} join cannot be salted.")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides."
        )
    if many_to_many:
        sampling_jobs = (
            partial(hot_key_pieces, side, keys, HOT_MULTIPLYING_ROWS)
            for side in (left, right)
        )
        left_num_salts, right_num_salts = run_concurrently(
            left.sparkSession, *sampling_jobs
        )
    else:
        left_num_salts = hot_key_pieces(left, keys, HOT_KEY_ROWS)
        right_num_salts = None
    salt_cols = []
    if left_num_salts is not None:
        left, right = _salt_and_replicate(left, right, left_num_salts, "_left_salt")
        salt_cols.append("_left_salt")
    if right_num_salts is not None:
        right, left = _salt_and_replicate(right, left, right_num_salts, "_right_salt")
        salt_cols.append("_right_salt")
    if salt_cols:
        left = spread(left, *keys, *salt_cols)
    return left.hint("merge").join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, using a broadcast join if it fits and a salted join otherwise.

    The size check takes an extra pass over ``right``, so it should be a scan or materialized.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`broadcast_or_salted_join`, materializing the derived ``lookup`` so it is computed only once."""
    return broadcast_or_salted_join(rows, materialize(lookup), keys, how)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has too few partitions for the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
