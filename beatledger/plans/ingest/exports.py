"""Incident exports for downstream systems. Each function returns the exported data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc_nulls_last

from beatledger.functions.cases import solved_share
from beatledger.operators.ordering import number_rows
from beatledger.plans.income.zones import build_zone_profiles
from beatledger.sources.folders import output_path
from beatledger.sources.sinks import (
    Report,
    require_absent,
    write_csv,
    write_table,
    write_tuples,
)
from beatledger.sources.tables import DataLocation, read_incidents
from beatledger.sources.text_files import read_lines


def incidents_by_age_export(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Export all incidents as CSV, sorted by descending victim age, with consecutive row numbers.

    Reading the part files in name order preserves the sort. ``single_file`` writes one file from a single task.
    Returns ``row_no``, ``vict_age`` and ``dr_no`` for each exported row.
    """
    path = output_path(spark, output_dir, "incidents_by_age")
    if not replace:
        require_absent(spark, path)
    numbered = number_rows(
        read_incidents(spark, data), [desc_nulls_last("vict_age"), "dr_no"], "row_no"
    )
    output = (
        numbered.repartition(1).sortWithinPartitions("row_no")
        if single_file
        else numbered
    )
    write_csv(output, path, replace=replace)
    return numbered.select("row_no", "vict_age", "dr_no")


def incidents_parquet_export(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Write all periods to one Parquet table with normalized column names, overwriting any existing table."""
    return write_table(
        read_incidents(spark, data), output_path(spark, output_dir, "incidents.parquet")
    )


def incidents_csv_export(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Archive all incidents under a run ID as CSV files with headers. An existing run is never overwritten."""
    incidents = read_incidents(spark, data)
    write_csv(incidents, Report(spark, "incidents", output_dir, run_id).path)
    return incidents


def case_lines_export(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export each incident's report number, area and status as a line of text like ``(17, 'Larkfen', 'IC')``."""
    path = Report(spark, "case_lines", output_dir, run_id).path
    write_tuples(
        read_incidents(spark, data).select("dr_no", "area_name", "status"), path
    )
    return read_lines(spark, path, "line")


def zone_profiles_export(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str = "current",
) -> DataFrame:
    """Export postal zone population and income as CSV, overwriting the previous export."""
    report = Report(
        spark, "zone_profiles", output_dir, run_id, replace=True, single_file=False
    )
    return report.write_csv(build_zone_profiles(spark, data))


def area_summary_export(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export each area's incident count and closure rate as a single CSV file for use in a spreadsheet."""
    report = Report(spark, "area_summary", output_dir, run_id)
    by_area = read_incidents(spark, data).groupBy("area")
    return report.write_csv(
        by_area.agg(count("*").alias("cases"), solved_share().alias("solved_rate")),
        ["area"],
    )
