"""Case closure metrics over time, derived from the incident tables and the status update feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lit,
    make_dt_interval,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from beatledger.functions.cases import (
    is_applicable_update,
    is_closing_update,
    is_solved,
)
from beatledger.functions.dates import (
    SECONDS_PER_DAY,
    filter_and_parse_dates,
    seconds_between,
)
from beatledger.operators.calendars import fill_missing_months, month_range
from beatledger.operators.cases import (
    YEAR_AND_AREA,
    applicable_updates,
    first_reports,
    latest_updates,
)
from beatledger.operators.joins import broadcast_or_salted_join, is_hot_key
from beatledger.operators.ordering import carry_forward
from beatledger.operators.quantiles import exact_median
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_incidents, read_table

_OPEN, _SOLVED, _WITHDRAWN = range(3)


def closure_rate_as_of(
    spark: SparkSession, data: DataLocation, *, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute closure rates as of fixed numbers of days after each report, so that years are comparable.

    At each horizon, a row with a valid date takes the state of its latest update as of that time, falling
    back to its own status. Withdrawn rows are excluded. Reports and updates are unioned into one timeline per
    report number rather than joined, so the work stays linear when a key has many of both.
    """
    horizons = sorted(set(horizons))
    incidents = read_incidents(spark, data)
    updates = applicable_updates(read_table(spark, data, "case_updates"))
    is_hot = is_hot_key(
        incidents.select("dr_no").union(updates.select("dr_no")), "dr_no"
    )

    row_state = when(is_solved(), _SOLVED).otherwise(_OPEN)
    reports = filter_and_parse_dates(incidents).select(
        "dr_no", "reported_at", *YEAR_AND_AREA, row_state.alias("own_state")
    )
    reports = (
        reports.withColumn("count", lit(1))
        if is_hot is None
        else reports.groupBy(*reports.columns).count()
    )
    # Shift each update back by the horizon: it applies to reports made at or after the shifted timestamp.
    changes = (
        latest_updates(updates, ["dr_no", "changed_at"])
        .withColumn("horizon", explode(lit(horizons)))
        .withColumn("reported_at", col("changed_at") - make_dt_interval("horizon"))
        .withColumn("state", when(col("withdrawn"), _WITHDRAWN).otherwise(row_state))
        .select("dr_no", "reported_at", "horizon", "state")
    )
    timeline = carry_forward(
        reports.unionByName(changes, allowMissingColumns=True),
        "dr_no",
        "reported_at",
        {
            f"after_{horizon}": when(col("horizon") == horizon, col("state"))
            for horizon in horizons
        },
        hot=is_hot,
        tiebreak=[asc_nulls_last("horizon")],
    )

    stack_args = ", ".join(
        f"{horizon}, coalesce(after_{horizon}, own_state)" for horizon in horizons
    )
    return (
        timeline.filter("horizon IS NULL")
        .selectExpr(
            *YEAR_AND_AREA,
            "count",
            f"stack({len(horizons)}, {stack_args}) AS (horizon_days, state)",
        )
        .filter(col("state") != _WITHDRAWN)
        .groupBy(*YEAR_AND_AREA, "horizon_days")
        .agg(
            F.sum("count").alias("cases"),
            expr(f"sum(if(state = {_SOLVED}, count, 0)) / sum(count)").alias(
                "solved_rate"
            ),
        )
    )


def time_to_closure(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the mean and median days from report to first closure, by year and area.

    Updates dated before the report, later reopenings and the report's own status are ignored.
    """
    cases = materialize(
        first_reports(read_incidents(spark, data)).drop("reported_open")
    )
    closures = read_table(spark, data, "case_updates").filter(
        is_applicable_update() & is_closing_update()
    )
    first_closures = (
        broadcast_or_salted_join(
            closures.select("dr_no", "changed_at"),
            cases.select("dr_no", "reported_at"),
            ["dr_no"],
        )
        .filter("changed_at >= reported_at")
        .groupBy("dr_no")
        .agg(F.min("changed_at").alias("closed_at"))
    )
    duration = (
        seconds_between("reported_at", "closed_at").cast("double") / SECONDS_PER_DAY
    )
    durations = materialize(
        cases.hint("merge")
        .join(first_closures, "dr_no", "left")
        .select(
            year("reported_at").alias("report_year"),
            "area_name",
            duration.alias("days"),
        )
    )

    group_key = struct(*YEAR_AND_AREA).alias("group")
    totals = durations.groupBy(group_key).agg(
        count("*").alias("cases"),
        count("days").alias("closed_cases"),
        avg("days").alias("mean_days"),
    )
    medians = exact_median(durations, YEAR_AND_AREA, "days", bucket_width=1)
    return totals.join(
        medians.select(group_key, col("median").alias("median_days")), "group", "left"
    ).select("group.*", "cases", "closed_cases", "mean_days", "median_days")


def open_case_backlog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each area's open cases at the end of every month.

    Rather than being exploded to one row per open month, a case contributes +1 in the month it opens and -1
    in the month it closes. The backlog is the running sum of those deltas.
    """
    reports = first_reports(read_incidents(spark, data)).select(
        "dr_no",
        trunc(to_date("reported_at"), "month").alias("month_start"),
        struct("area_name", "reported_open").alias("case"),
    )
    updates = applicable_updates(read_table(spark, data, "case_updates"))
    updates = updates.withColumn("month_start", trunc(to_date("changed_at"), "month"))
    month_end_states = latest_updates(updates, ["dr_no", "month_start"]).select(
        "dr_no", "month_start", (~col("withdrawn") & ~is_solved()).alias("updated_open")
    )

    # A case has at most one update row per month, so the number of months bounds the window partition size.
    case_window = Window.partitionBy("dr_no").orderBy("month_start", "updated_open")
    running_window = case_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = reports.unionByName(
        month_end_states, allowMissingColumns=True
    ).withColumns(
        {
            "known": last("case", ignorenulls=True).over(running_window),
            "latest": last("updated_open", ignorenulls=True).over(running_window),
        }
    )
    is_open = expr(
        "if(known IS NOT NULL AND coalesce(latest, known.reported_open), 1, 0)"
    )
    changes = materialize(
        states.withColumn("change", is_open - lag(is_open, default=0).over(case_window))
        .filter("known IS NOT NULL")
        .groupBy("known.area_name", "month_start")
        .agg(F.sum("change").alias("change"), count("case").alias("reported"))
    )

    monthly = fill_missing_months(
        changes, "area_name", month_range(changes.filter("reported > 0")), ["change"]
    )
    backlog = F.sum("change").over(
        Window.partitionBy("area_name").orderBy("month_start")
    )
    return monthly.select("area_name", "month_start", backlog.alias("open_cases"))
