"""Gap filling for monthly counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)


def month_range(monthly: DataFrame) -> Column:
    """Return a constant array of months from the earliest to the latest ``month_start``, or null for empty input."""
    start, end = monthly.agg(
        unix_date(F.min("month_start")), unix_date(F.max("month_start"))
    ).first()
    start, end = (date_from_unix_date(lit(day)) for day in (start, end))
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def fill_missing_months(
    monthly: DataFrame, key: str, months: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``month_start`` in ``months``, filling missing counts with 0.

    Rows outside ``months`` are dropped. ``monthly`` is read twice.
    """
    date_spine = (
        monthly.select(key).distinct().withColumn("month_start", explode(months))
    )
    in_range = monthly.filter(array_contains(months, col("month_start"))).select(
        key, "month_start", *count_cols
    )
    return (
        in_range.unionByName(date_spine.withColumns(dict.fromkeys(count_cols, lit(0))))
        .groupBy(key, "month_start")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
