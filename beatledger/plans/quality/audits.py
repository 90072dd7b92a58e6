"""Audits of report numbers and dates, and sampling of reports for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, xxhash64, year

from beatledger.functions.dates import parse_report_time, year_from_text
from beatledger.operators.joins import lookup_join
from beatledger.operators.ordering import top_per_group
from beatledger.sources.schemas import INCIDENT_COLUMNS
from beatledger.sources.tables import DataLocation, read_incidents


def repeated_report_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find duplicate report numbers and distinguish exact duplicates from conflicting versions.

    Duplicate keys are rare, so they are found from ``dr_no`` alone and only their rows are compared in full.
    """
    incidents = read_incidents(spark, data, with_source=True).filter(
        "dr_no IS NOT NULL"
    )
    duplicate_keys = (
        incidents.groupBy("dr_no").count().filter("count > 1").select("dr_no")
    )
    versions = (
        lookup_join(incidents, duplicate_keys, ["dr_no"], "left_semi")
        .groupBy(*INCIDENT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("source_table").alias("first"),
            F.max("source_table").alias("last"),
        )
    )
    column_diffs_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in INCIDENT_COLUMNS
    )
    return versions.groupBy("dr_no").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        (F.min("first") != F.max("last")).alias("in_both_tables"),
        expr(f"array_compact(array({column_diffs_sql}))").alias("differing_columns"),
    )


def report_date_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the year from strict date parsing with the year extracted from the raw date string."""
    incidents = read_incidents(spark, data, with_source=True).withColumn(
        "reported_at", parse_report_time()
    )
    year_columns = [
        year("reported_at").alias("strict_year"),
        year_from_text().alias("text_year"),
    ]
    return incidents.groupBy("source_table", *year_columns).agg(
        count("*").alias("row_count"),
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
    )


def stratified_incident_sample(
    spark: SparkSession, data: DataLocation, *, per_area: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of reports stratified by area, with sampling weights for citywide estimates.

    Each report is assigned to the smallest area number among its rows. Within an area, reports are ordered
    by a seeded hash of ``dr_no``, so the sample is independent of row order and partitioning.
    """
    incidents = read_incidents(spark, data).filter("dr_no IS NOT NULL")
    reports = incidents.groupBy("dr_no").agg(F.min("area").alias("area"))
    sample = top_per_group(
        reports, ["area"], [xxhash64(lit(seed), "dr_no"), "dr_no"], per_area
    )
    stratum_sizes = reports.groupBy(col("area").alias("stratum")).count()
    weight = col("count") / least("count", lit(per_area))
    return sample.join(stratum_sizes, expr("area <=> stratum")).select(
        "dr_no", "area", weight.alias("weight")
    )
