"""Restatement of the published reports after corrections and status changes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatledger.operators.cases import applicable_updates, latest_updates
from beatledger.plans.closure.ranking import closure_rate_rank
from beatledger.plans.stations.nearest import nearest_station_stats
from beatledger.plans.upkeep.reports import extract_upsert
from beatledger.plans.upkeep.statuses import apply_decisions, find_rejected_updates
from beatledger.plans.victims.age_bands import age_band_counts
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.schemas import CURRENT_PERIOD, EARLIER_PERIOD, INCIDENT_COLUMNS
from beatledger.sources.sinks import Report, write_table
from beatledger.sources.tables import (
    DataLocation,
    union_by_name,
    read_table,
    table_path,
)

# One entry per report: (job, year expression, grouping column, measure columns).
_REPORTS = (
    (age_band_counts, "int(NULL)", "age_group", ["victims"]),
    (closure_rate_rank, "report_year", "area_name", ["solved_rate", "rate_rank"]),
    (
        nearest_station_stats,
        "int(NULL)",
        "division",
        ["incident_count", "average_crime_distance"],
    ),
)
_METRIC_KEYS = ["report", "report_year", "group_name", "measure"]


def _write_new_state(
    spark: SparkSession, data: DataLocation, folder: str
) -> DataLocation:
    periods = {
        EARLIER_PERIOD: read_table(spark, data, EARLIER_PERIOD),
        CURRENT_PERIOD: extract_upsert(spark, data, folder),
    }
    periods = {table: df.select(*INCIDENT_COLUMNS) for table, df in periods.items()}
    feed = read_table(spark, data, "case_updates")
    effective_updates = materialize(latest_updates(applicable_updates(feed)))

    def write_period(table: str) -> None:
        write_table(
            apply_decisions(periods[table], effective_updates).drop("update_id"),
            table_path(folder, table),
        )

    run_concurrently(
        spark,
        *(partial(write_period, table) for table in periods),
        lambda: write_table(
            find_rejected_updates(feed, union_by_name(periods), effective_updates),
            f"{folder}/unusable_updates",
        ),
    )
    unchanged_paths = {
        table: table_path(data, table) for table in ("stations", "mo_codes")
    }
    return unchanged_paths | {table: table_path(folder, table) for table in periods}


def _compute_report_metrics(
    spark: SparkSession, data: DataLocation, folder: str, state: str
) -> list[DataFrame]:
    results = run_concurrently(
        spark, *(partial(job, spark, data, folder, state) for job, *_ in _REPORTS)
    )
    return [
        df.selectExpr(
            f"'{state}' AS state",
            f"'{job.__name__}' AS report",
            f"{year_expr} AS report_year",
            f"{group_column} AS group_name",
            f"'{measure}' AS measure",
            f"double({measure}) AS value",
        )
        for df, (job, year_expr, group_column, measures) in zip(results, _REPORTS)
        for measure in measures
    ]


def restate_reports(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Update the incidents and compare the metrics of the three incident reports before and after.

    The refresh files are merged first, so the update feed also applies to newly inserted reports. The run's folder
    contains the new incident tables, the rejected lines and updates, the ``old`` and ``new`` version of each report,
    and the comparison. A value is null if its group is missing from that version.
    """
    folder = Report(spark, "restate_reports", output_dir, run_id).path
    metrics = _compute_report_metrics(
        spark, data, folder, "old"
    ) + _compute_report_metrics(
        spark, _write_new_state(spark, data, folder), folder, "new"
    )
    pivot_exprs = (
        expr(f"max(if(state = '{state}', value, NULL)) AS {state}_value")
        for state in ("old", "new")
    )
    comparison = (
        reduce(DataFrame.union, metrics).groupBy(*_METRIC_KEYS).agg(*pivot_exprs)
    )
    return Report(spark, "comparison", folder, "old_new").write_csv(
        comparison, _METRIC_KEYS
    )
