"""Incident volume trends by area. Rows without a valid date or an area number are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    expr,
    hour,
    lit,
    substring,
    trunc,
    try_divide,
    unix_date,
    upper,
    weekday,
)

from beatledger.functions.dates import filter_and_parse_dates
from beatledger.operators.calendars import fill_missing_months, month_range
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.plans.inputs import read_codes
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_incidents


def read_dated_area_incidents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read incidents that have a valid date and an area number, and add ``month_start``."""
    incidents = filter_and_parse_dates(
        read_incidents(spark, data).filter("area IS NOT NULL")
    )
    return incidents.withColumn("month_start", trunc("report_date", "month"))


def weapon_share_monthly(
    spark: SparkSession,
    data: DataLocation,
    *,
    trailing_months: int = 12,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Count weapon-related incidents per area and month, and compute their share over a trailing window."""
    incidents = read_codes(spark, data, keywords).flag(
        read_dated_area_incidents(spark, data), "armed"
    )
    counts = materialize(
        incidents.groupBy("area", "month_start").agg(
            F.count("*").alias("incidents"), count_if("armed").alias("weapon_incidents")
        )
    )
    monthly = fill_missing_months(
        counts, "area", month_range(counts), ["incidents", "weapon_incidents"]
    )
    trailing_window = (
        Window.partitionBy("area")
        .orderBy("month_start")
        .rowsBetween(1 - trailing_months, 0)
    )
    share = try_divide(
        F.sum("weapon_incidents").over(trailing_window),
        F.sum("incidents").over(trailing_window),
    )
    return monthly.withColumn("trailing_share", share)


def weekday_hour_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each area's distribution of reports over the 168 hours of the week, for shift planning.

    Monday is day 1. Reports at exactly midnight are excluded, since that is the placeholder for an unknown time.
    """
    incidents = read_dated_area_incidents(spark, data).filter(
        upper(substring("date_rptd", 12, 11)) != "12:00:00 AM"
    )
    hour_of_week = weekday("report_date") * 24 + hour("reported_at")
    histograms = (
        incidents.groupBy("area", hour_of_week.alias("hour"))
        .count()
        .groupBy("area")
        .agg(
            expr("map_from_entries(collect_list(struct(hour, count))) AS counts"),
            F.sum("count").alias("total"),
        )
    )
    return histograms.withColumn(
        "hour", expr("explode(sequence(0, 7 * 24 - 1))")
    ).selectExpr(
        "area",
        "int(hour div 24) + 1 AS weekday_no",
        "hour % 24 AS hour_no",
        "coalesce(counts[hour], 0) AS incidents",
        "coalesce(counts[hour], 0) / total AS area_share",
    )


def daily_spikes(
    spark: SparkSession,
    data: DataLocation,
    *,
    baseline_days: int = 28,
    deviations: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Detect spikes in each area's daily report count against a rolling baseline.

    A day is a spike if its distinct report count exceeds the baseline mean by more than ``deviations``
    population standard deviations. Days without reports count as 0, and days too early to have a full
    baseline are skipped.
    """
    incidents = read_dated_area_incidents(spark, data).filter("dr_no IS NOT NULL")
    daily = materialize(
        incidents.groupBy("area", "report_date").agg(
            count_distinct("dr_no").alias("incidents")
        )
    )
    first_day = daily.agg(F.min("report_date")).scalar()

    # Use exact integer arithmetic so rounding errors cannot flag a count that equals the threshold.
    count = col("incidents").cast("decimal(14,0)")
    baseline_window = (
        Window.partitionBy("area")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total, sum_squares = (
        coalesce(F.sum(term).over(baseline_window), lit(0))
        for term in (count, count * count)
    )
    daily_stats = daily.withColumns(
        {
            "total": total,
            "excess": baseline_days * count - total,
            "spread": baseline_days * sum_squares - total * total,
        }
    )
    return (
        daily_stats.filter(col("report_date") >= date_add(first_day, baseline_days))
        .filter(
            f"incidents >= {min_incidents} AND excess > 0 AND excess * excess > {deviations**2} * spread"
        )
        .selectExpr(
            *daily.columns,
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(spread) / {baseline_days} AS baseline_sd",
        )
    )
