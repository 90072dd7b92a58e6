"""Order-dependent operations that avoid moving a whole table or a hot key into a single task."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from beatledger.functions import ColumnOrName
from beatledger.scratch import materialize
from beatledger.session import get_parallelism

# Spark numbers output files with five digits, so only this many sort correctly by name.
_MAX_ORDERED_PARTITIONS = 100_000

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number as the first column.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions.
    """
    num_partitions = min(get_parallelism(df.sparkSession), _MAX_ORDERED_PARTITIONS)
    # Including the source partition id lets a range boundary split a long run of rows with equal sort keys.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_partitions, *order_by, "_origin"
    )
    ordered = materialize(
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions)), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_index = col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return ordered.select((partition_offset + row_index).alias(output_col), *df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number.

    Spark applies the limit to each partition before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` lexicographically with nulls first."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_least"))
        .select(*keys, "_least.*")
    )


def carry_forward(
    df: DataFrame,
    key: str,
    time_col: str,
    values: Mapping[str, Column],
    *,
    hot: Column | None,
    tiebreak: Sequence[ColumnOrName] = (),
    backwards: bool = False,
) -> DataFrame:
    """Add a column for each of ``values`` with its last non-null value among earlier rows of the same key.

    This serves as both ``lag`` and an as-of join; ``backwards`` uses the later rows instead. Keys that
    match the ``hot`` predicate are also partitioned by day, and each day is seeded with the final values
    of the preceding days.
    """
    direction = desc if backwards else asc
    order_by = [direction(time_col), *tiebreak]

    def lag_non_null(
        value: ColumnOrName,
        partition_cols: Sequence[str],
        sort_cols: Sequence[ColumnOrName],
    ) -> Column:
        frame = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value, ignorenulls=True).over(frame)

    if hot is None:
        return df.withColumns(
            {
                name: lag_non_null(value, [key], order_by)
                for name, value in values.items()
            }
        )

    day_keys = [key, "_day"]
    intraday_values = {
        name: lag_non_null(value, day_keys, order_by) for name, value in values.items()
    }
    is_last_in_day = lead(lit(False), default=True).over(
        Window.partitionBy(*day_keys).orderBy(*order_by)
    )
    by_day = df.withColumn("_day", when(hot, to_date(time_col)))
    by_day = materialize(
        by_day.withColumns({**intraday_values, "_ends_day": is_last_in_day})
    )

    day_end_values = by_day.filter("_ends_day AND _day IS NOT NULL").select(
        *day_keys,
        *(coalesce(value, col(name)).alias(name) for name, value in values.items()),
    )
    prior_values = struct(
        *(lag_non_null(name, [key], [direction("_day")]).alias(name) for name in values)
    )
    # Wrapping the join key in a struct makes the join null-safe.
    day_start_values = day_end_values.select(
        struct(*day_keys).alias("_key"), prior_values.alias("_carried")
    )
    hot_rows = (
        by_day.filter("_day IS NOT NULL")
        .withColumn("_key", struct(*day_keys))
        .hint("merge")
    )
    filled_hot_rows = hot_rows.join(day_start_values, "_key").withColumns(
        {name: coalesce(name, f"_carried.{name}") for name in values}
    )
    columns = [*df.columns, *values]
    return (
        by_day.filter("_day IS NULL")
        .select(*columns)
        .union(filled_hot_rows.select(*columns))
    )
