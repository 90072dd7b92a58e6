"""Exact row numbering using range buckets over an integer key and prefix sums of the bucket sizes."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    row_number,
    when,
)

from beatledger.functions import ColumnOrName
from beatledger.llm.documents import unique_column_name
from beatledger.session import get_parallelism

# Range buckets are hash-partitioned across tasks, so each task needs several for the load to be balanced.
_RANGES_PER_TASK = 8


def range_bucket(df: DataFrame, key: str, num_buckets: int) -> Column:
    """Assign each row to one of ``num_buckets`` ascending key ranges with roughly equal row counts.

    Null keys go to bucket 0. Computing the boundaries reads only the key column, whereas a range shuffle
    would compute entire rows twice.
    """
    percentiles = from_json(
        lit(json.dumps([i / num_buckets for i in range(1, num_buckets + 1)])),
        "array<double>",
    )
    quantiles = (
        df.agg(
            percentile_approx(col(key).cast("bigint"), percentiles, 20 * num_buckets)
        ).first()[0]
        or []
    )
    boundaries = from_json(
        lit(json.dumps(sorted(set(quantiles[:-1])))), "array<bigint>"
    )
    search_steps = lit(
        [1 << power for power in reversed(range(num_buckets.bit_length()))]
    )
    return aggregate(
        search_steps,
        lit(0),
        lambda bucket, step: bucket
        + when(get(boundaries, bucket + step - 1) < col(key), step).otherwise(0),
    )


def with_row_index(
    df: DataFrame,
    output_col: str,
    key: str,
    tiebreak: Sequence[ColumnOrName] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index ordered by ``key`` and ``tiebreak``, nulls first.

    Numbering restarts for each group of the ``within`` columns, which must be non-null; a large group is still
    distributed across all tasks. The rows are shuffled once, and their keys are read twice before that, so
    the keys must be deterministic.
    """
    bucket_col = unique_column_name(df, "_range")
    offset_col = unique_column_name(df, "_base")
    bucketed_df = df.withColumn(
        bucket_col,
        range_bucket(df, key, _RANGES_PER_TASK * get_parallelism(df.sparkSession)),
    )
    partition_cols = [*within, bucket_col]
    running_count = F.sum("count").over(Window.partitionBy(*within).orderBy(bucket_col))
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, (running_count - col("count")).alias(offset_col))
    )
    local_index = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy(key, *tiebreak))
        - 1
    )
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), partition_cols)
    return joined_df.withColumn(output_col, col(offset_col) + local_index).drop(
        bucket_col, offset_col
    )
