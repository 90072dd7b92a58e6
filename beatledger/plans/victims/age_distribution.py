"""Victim age distribution by offence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from beatledger.functions.ages import valid_age_or_null
from beatledger.sources.tables import DataLocation, read_incidents


def victim_age_percentiles(
    spark: SparkSession, data: DataLocation, *, percents: Sequence[int] = (25, 50, 90)
) -> DataFrame:
    """Compute the mean and exact percentiles of victim age per offence, counting unknown ages separately.

    Percentiles use the nearest-rank method: the smallest age whose cumulative share of known ages reaches the percentage.
    Age has low cardinality, so each offence is aggregated to a small histogram before sorting.
    """
    histogram = (
        read_incidents(spark, data)
        .groupBy("crm_cd_desc", valid_age_or_null().alias("age"))
        .count()
    )
    known_count = when(col("age").isNotNull(), col("count")).otherwise(0)
    window = Window.partitionBy("crm_cd_desc")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(known_count).over(window.orderBy("age")),
            "total": F.sum(known_count).over(window),
        }
    )
    return cumulative.groupBy("crm_cd_desc").agg(
        F.sum(known_count).alias("known_ages"),
        F.sum(col("count") - known_count).alias("unknown_ages"),
        try_divide(F.sum(col("age") * known_count), F.sum(known_count)).alias(
            "mean_age"
        ),
        *(
            expr(f"min(if(up_to * 100 >= total * {p:d}, age, NULL)) AS p{p:d}")
            for p in percents
        ),
    )
