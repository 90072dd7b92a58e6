"""Resumable pipeline that runs the source conversion and the four standard reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract

from beatledger.plans.closure.ranking import closure_rate_rank
from beatledger.plans.income.per_person import income_per_person
from beatledger.plans.ingest.convert import (
    DEFAULT_MANIFEST,
    Manifest,
    convert_datasets,
    dataset_paths,
    require_sources,
)
from beatledger.plans.stations.nearest import nearest_station_stats
from beatledger.plans.victims.age_bands import age_band_counts
from beatledger.sources import folders
from beatledger.sources.sinks import Report
from beatledger.sources.text_files import read_csv, read_lines


@dataclass(frozen=True)
class _StandardReport:
    job: Callable[..., DataFrame]
    # The CSV column to sum in the run summary; None for text reports, which use the last field of each line.
    figure: str | None

    def summary(self, spark: SparkSession, output_dir: str, run_id: str) -> DataFrame:
        """Read the written report and return one row with its name, row count and metric total."""
        path = Report.folder(spark, self.job.__name__, output_dir, run_id)
        if self.figure is None:
            df = read_lines(spark, path, "line")
            metric = regexp_extract("line", r"([^ ]+)\)\z", 1)
        else:
            df = read_csv(spark, path)
            metric = col(self.figure)
        return df.agg(
            lit(self.job.__name__).alias("report"),
            count("*").alias("row_count"),
            coalesce(F.sum(metric.try_cast("double")), lit(0.0)).alias("total"),
        )


_REPORTS = (
    _StandardReport(age_band_counts, None),
    _StandardReport(closure_rate_rank, "Solved_Rate"),
    _StandardReport(income_per_person, "income_per_person"),
    _StandardReport(nearest_station_stats, "incident_count"),
)


def run_all_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    *,
    manifest: Manifest = DEFAULT_MANIFEST,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Convert the source files, write the four standard reports, and return each report's row count and total.

    A stage's completion marker is created only after all its output is written. Rerunning with the same
    ``run_id`` skips completed stages and reruns the rest, overwriting any partial output. ``on_stage`` is
    called with the name of each stage as it completes.
    """
    missing_tables = [table for table in DEFAULT_MANIFEST if table not in manifest]
    if missing_tables:
        raise ValueError(f"The manifest lacks the tables: {', '.join(missing_tables)}.")
    require_sources(spark, manifest, input_dir)
    tables_dir, progress_dir = (
        Report.folder(spark, name, output_dir, run_id)
        for name in ("tables", "progress")
    )
    table_paths = dataset_paths(spark, manifest, tables_dir)

    stages = [
        partial(convert_datasets, spark, input_dir, tables_dir, manifest=manifest)
    ]
    stages += [
        partial(report.job, spark, table_paths, output_dir, run_id, replace=True)
        for report in _REPORTS
    ]
    completed_stages = folders.list_names(spark, progress_dir)
    for stage in stages:
        name = stage.func.__name__
        if name not in completed_stages:
            stage()
            folders.create_marker(spark, f"{progress_dir}/{name}")
            if on_stage:
                on_stage(name)
    summaries = (report.summary(spark, output_dir, run_id) for report in _REPORTS)
    return reduce(lambda acc, df: acc.union(df), summaries)
