"""Running totals that support retractions.

Each report is counted using its best version so far: the one nearest a station, or its latest update. Spark's
streaming aggregations emit a key's new value but not its previous one, so these jobs store the best
versions in a table. Each batch retracts the superseded versions from the totals and adds the new ones,
reading only the affected buckets and shuffling only the affected reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from beatledger.functions.cases import is_solved
from beatledger.functions.dates import report_year
from beatledger.operators.cases import (
    UPDATE_FIELDS,
    YEAR_AND_AREA,
    applicable_updates,
    latest_updates,
    rank_areas,
    sum_closure_counts,
)
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.plans.inputs import read_codes, read_stations
from beatledger.plans.stations.nearest import assign_weapon_reports
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_incidents
from beatledger.sources.versions import (
    TableWriter,
    VersionedTables,
    assign_buckets,
    bucket_pruning_filter,
)
from beatledger.streaming.runner import Pace, StreamJob

_BEST_VERSIONS_TABLE = "best_versions"


def _upsert_best_versions(
    tables: VersionedTables,
    write: TableWriter,
    candidates: DataFrame,
    fields: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Upsert reports whose candidate ``fields`` supersede the stored ones, returning ``new`` and ``old`` values.

    ``candidates`` has one row per ``dr_no``, and ``agg_func`` selects the better of two versions.
    """
    # Wrap the report number in a struct to make the join key null-safe.
    candidates = materialize(
        candidates.select(struct("dr_no").alias("report"), struct(*fields).alias("new"))
    )
    bucket_filter = bucket_pruning_filter(candidates, ["report"])
    report_keys = candidates.select("report")
    stored_versions = tables.merged(
        _BEST_VERSIONS_TABLE,
        ["report"],
        lambda df: broadcast_or_salted_join(
            df.filter(bucket_filter), report_keys, ["report"], "left_semi"
        ),
    )
    versions = candidates.selectExpr("report", "new", "if(false, new, NULL) AS old")
    if stored_versions is not None:
        versions = versions.union(stored_versions.select("report", "new", "new"))
    best_versions = versions.groupBy("report").agg(
        agg_func("new").alias("new"), F.max("old").alias("old")
    )
    return write(
        _BEST_VERSIONS_TABLE,
        assign_buckets(best_versions.filter("NOT new <=> old"), ["report"]),
    )


def stream_nearest_station_stats(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Assign weapon-related reports to their nearest station as they arrive, and update the ``totals`` table.

    A report is reassigned if a later version of it is closer to a station.
    """
    job = StreamJob(spark, "stream_nearest_station_stats", data, output_dir, pace)
    stations = read_stations(spark, data)
    weapon_codes = read_codes(spark, data, keywords)

    def update_totals(batch_df: DataFrame, write: TableWriter) -> None:
        candidates = assign_weapon_reports(batch_df, stations, weapon_codes)
        changed_reports = _upsert_best_versions(
            job.tables, write, candidates, ["distance_km", "division"], F.min
        )
        # Use decimals so that retracting a distance is exact and the totals never drift.
        deltas = changed_reports.selectExpr(
            "stack(2, 1, new, -1, old) AS (sign, version)"
        ).selectExpr(
            "version.division",
            "if(version IS NULL, 0, sign) AS incident_count",
            "cast(sign * version.distance_km AS decimal(18,13)) AS total_km",
        )
        previous_totals = job.tables.latest("totals")
        if previous_totals is not None:
            deltas = deltas.union(previous_totals.select(*deltas.columns))
        totals = deltas.groupBy("division").agg(
            F.sum("incident_count").alias("incident_count"),
            F.sum("total_km").cast("decimal(38,13)").alias("total_km"),
        )
        avg_distance = expr("double(total_km) / incident_count")
        write(
            "totals",
            totals.filter("incident_count > 0").withColumn(
                "average_crime_distance", avg_distance
            ),
        )

    job.run(
        job.stepping(
            job.read_incidents(),
            update_totals,
            compact={_BEST_VERSIONS_TABLE: ["report"]},
        )
    )
    schema = "division string, average_crime_distance double, incident_count bigint"
    totals = job.or_empty(job.tables.latest("totals"), schema)
    return totals.select("division", "average_crime_distance", "incident_count")


def _contribution(update_col: str) -> tuple[Column, Column]:
    """Return an incident row's contribution to its area's case and solved counts, given a nullable update."""
    is_counted = expr(f"{update_col}.withdrawn IS NOT TRUE")
    solved = when(col(update_col).isNull(), col("solved")).otherwise(
        is_solved(f"{update_col}.status").cast("int")
    )
    return is_counted.cast("int"), when(is_counted, solved).otherwise(0)


def stream_closure_rates(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain the yearly closure ``ranking`` as status changes and withdrawals arrive.

    The first run snapshots the required incident columns as a baseline, to which all later updates are applied.
    """
    job = StreamJob(spark, "stream_closure_rates", data, output_dir, pace)
    if "baseline" not in job.tables.labels():
        baseline = read_incidents(spark, data).select(
            "dr_no",
            report_year().alias("report_year"),
            "area_name",
            is_solved().cast("int").alias("solved"),
        )
        with job.tables.step("baseline") as write:
            baseline = write("reports", assign_buckets(baseline, ["dr_no"]))
            write(
                "ranking",
                rank_areas(sum_closure_counts(baseline.withColumn("cases", lit(1)))),
            )
    reports = job.tables.latest("reports")
    (new_cases, new_solved), (old_cases, old_solved) = _contribution(
        "new"
    ), _contribution("old")
    delta_cols = [
        (new_cases - old_cases).alias("cases"),
        (new_solved - old_solved).alias("solved"),
    ]

    def update_ranking(batch_df: DataFrame, write: TableWriter) -> None:
        candidates = latest_updates(applicable_updates(batch_df))
        changed_reports = _upsert_best_versions(
            job.tables, write, candidates, UPDATE_FIELDS, F.max
        )
        changed_reports = changed_reports.select("report.dr_no", "new", "old")
        affected_rows = broadcast_or_salted_join(
            reports.filter(bucket_pruning_filter(changed_reports, ["dr_no"])),
            changed_reports,
            ["dr_no"],
        )
        deltas = affected_rows.select(*YEAR_AND_AREA, *delta_cols)
        counts = sum_closure_counts(
            job.tables.latest("ranking").select(*deltas.columns).union(deltas)
        )
        write("ranking", rank_areas(counts.filter("cases > 0")))

    job.run(
        job.stepping(
            job.read("case_updates"),
            update_ranking,
            compact={_BEST_VERSIONS_TABLE: ["report"]},
        )
    )
    return job.tables.latest("ranking").drop("solved")
