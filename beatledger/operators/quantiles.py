"""Exact per-group quantiles computed from histograms, without collecting a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, struct

from beatledger.operators.joins import lookup_join


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the running sum (``up_to``) and group ``total`` of a histogram's ``count`` column."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for an even count.

    A histogram with buckets of ``bucket_width`` locates the middle ranks, and only the one or two buckets
    that contain them are counted by individual value. ``df`` is read more than once.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*keys).alias("group"),
        floor(col(value_col) / bucket_width).alias("bucket"),
        value_col,
    )
    contains_median = "up_to >= lower_middle AND up_to - count < upper_middle"
    median_buckets = (
        with_cumulative_counts(
            values.groupBy("group", "bucket").count(), ["group"], "bucket"
        )
        .selectExpr(
            "*", "(total + 1) div 2 AS lower_middle", "total div 2 + 1 AS upper_middle"
        )
        .filter(contains_median)
        .selectExpr(
            "group",
            "bucket",
            "lower_middle - (up_to - count) AS lower_middle",
            "upper_middle - (up_to - count) AS upper_middle",
        )
    )
    candidates = lookup_join(values, median_buckets, ["group", "bucket"], "inner")
    histogram = candidates.groupBy(*median_buckets.columns, value_col).count()
    middle_values = with_cumulative_counts(
        histogram, ["group", "bucket"], value_col
    ).filter(contains_median)
    return (
        middle_values.groupBy("group")
        .agg(avg(value_col).alias("median"))
        .select("group.*", "median")
    )
