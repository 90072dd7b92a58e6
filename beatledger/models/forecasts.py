"""One-year forecasts, trained only on earlier data and returned alongside the actual values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count_if,
    desc,
    expr,
    lit,
    try_divide,
    when,
)

from beatledger.functions.dates import filter_and_parse_dates
from beatledger.functions.geo import grid_cell
from beatledger.models.training import DECIMALS
from beatledger.operators.calendars import fill_missing_months
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.plans.hotspots.places import HOTSPOT_CELLS_PER_DEGREE
from beatledger.plans.inputs import read_located_incidents, read_codes
from beatledger.plans.trends.volumes import read_dated_area_incidents
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation

# Exponential decay factors: the weight of each year relative to the following year.
_YEARLY_DECAY = 0.6
_LOCATION_YEARLY_DECAY = 0.8

# Fraction of the fitted trend that is extrapolated.
_TREND_DAMPING = 0.7

# Strength of the prior, in rows, that shrinks a cell's weapon share towards the citywide share.
_PRIOR_ROWS = 20


def monthly_volume_forecast(
    spark: SparkSession, data: DataLocation, *, year: int = 2025
) -> DataFrame:
    """Forecast monthly report counts per area for the given year.

    Seasonality is estimated citywide because a single area has too few reports. Each area gets its own
    level and damped trend, fitted by weighted least squares with more weight on recent months.
    """
    counts = (
        read_dated_area_incidents(spark, data)
        .groupBy("area", "month_start")
        .agg(F.count("*").alias("actual"))
    )
    counts = materialize(counts)
    is_past = F.year("month_start") < year
    # Use whole years so that every calendar month is equally represented in the seasonal pattern.
    first_year = (
        counts.filter(is_past).agg(F.min(F.year("month_start"))).first()[0] or year
    )
    months = expr(
        f"sequence(make_date({first_year}, 1, 1), make_date({year}, 12, 1), INTERVAL 1 MONTH)"
    )
    monthly_totals = dict(
        counts.filter(is_past).groupBy(F.month("month_start")).sum("actual").collect()
    )
    seasonal_factors = [
        12 * (monthly_totals.get(month, 0) + 1) / (sum(monthly_totals.values()) + 12)
        for month in range(1, 13)
    ]

    series = fill_missing_months(counts, "area", months, ["actual"]).withColumns(
        {
            "season": lit(seasonal_factors)[F.month("month_start") - 1],
            "t": expr(f"year(month_start) - {year} + (month(month_start) - 1) / 12"),
        }
    )
    area_window = Window.partitionBy("area")
    weight = when(is_past, F.pow(_YEARLY_DECAY, -col("t")) * col("season"))

    def weighted_mean(expression: str) -> Column:
        return try_divide(
            F.sum(weight * expr(expression)).over(area_window),
            F.sum(weight).over(area_window),
        )

    fitted = series.withColumns(
        {
            "has_history": bool_or(is_past & (col("actual") > 0)).over(area_window),
            "middle": weighted_mean("t"),
            "level": weighted_mean("actual / season"),
        }
    ).withColumn(
        "slope",
        try_divide(
            weighted_mean("(t - middle) * (actual / season - level)"),
            weighted_mean("pow(t - middle, 2)"),
        ),
    )
    expected = f"season * (level + {_TREND_DAMPING}D * slope * (t - middle))"
    forecast = f"round(greatest(0D, {expected}), {DECIMALS}) AS forecast"
    return fitted.filter(col("has_history") & ~is_past).selectExpr(
        "area", "month_start", "actual", forecast
    )


def hotspot_forecast(
    spark: SparkSession,
    data: DataLocation,
    *,
    year: int = 2025,
    count: int = 100,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Predict the grid cells with the most weapon-related incidents in the given year.

    Weapon incidents are too sparse per cell, so the forecast is the cell's recency-weighted yearly count of
    all incidents times its weapon share, which is shrunk towards the citywide share.
    """
    incidents = read_codes(spark, data, keywords).flag(
        filter_and_parse_dates(read_located_incidents(spark, data)), "armed"
    )
    cells = incidents.groupBy("report_year", *grid_cell(HOTSPOT_CELLS_PER_DEGREE))
    # Weights are multiples of 1/1024, so that sums are exact and ties do not depend on row order.
    lag_years = year - 1 - col("report_year")
    weight = when(
        lag_years >= 0, ceil(1024 * F.pow(_LOCATION_YEARLY_DECAY, lag_years)) / 1024
    ).otherwise(0)
    yearly_counts = materialize(
        cells.agg(
            F.count("*").alias("count"), count_if("armed").alias("armed")
        ).withColumn("weight", weight)
    )
    city_totals = yearly_counts.groupBy("report_year", "weight").agg(
        F.sum("count").alias("count"), F.sum("armed").alias("armed")
    )
    total_weight, city_share = city_totals.selectExpr(
        "sum(weight)", "try_divide(sum(weight * armed), sum(weight * count))"
    ).first()

    history = yearly_counts.groupBy("cell_y", "cell_x").agg(
        expr("sum(weight * count) AS count"),
        expr("sum(weight * armed) AS armed"),
        expr(f"sum(if(report_year = {year}, armed, 0)) AS actual"),
    )
    smoothed_share = (col("armed") + _PRIOR_ROWS * lit(city_share)) / (
        col("count") + _PRIOR_ROWS
    )
    forecast = (try_divide("count", lit(total_weight)) * smoothed_share).alias(
        "forecast"
    )
    cell_forecasts = history.filter("count > 0").select(
        "cell_y", "cell_x", forecast, "actual"
    )
    return cell_forecasts.orderBy(desc("forecast"), "cell_y", "cell_x").limit(count)
