"""Intermediate and supplementary aggregates for the standard reports: counts, rates and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    desc,
    expr,
    lower,
    posexplode,
    year,
)

from beatledger.functions.cases import solved_share
from beatledger.operators.cases import YEAR_AND_AREA, closure_counts
from beatledger.plans.closure.ranking import yearly_area_lists
from beatledger.plans.inputs import read_located_incidents, read_stations
from beatledger.sources.tables import DataLocation, read_incidents, read_table
from beatledger.sources.views import create_crime_view

STATUS_MIX_SQL = """
SELECT area_name, status, count(*) AS cases
FROM (SELECT `AREA NAME` AS area_name, `Status` AS status FROM crime)
GROUP BY area_name, status
"""

OFFENCE_RANKS_SQL = """
SELECT report_year,
       crm_cd_desc,
       count(*) AS cases,
       rank() OVER (PARTITION BY report_year ORDER BY count(*) DESC) AS volume_rank
FROM crime
GROUP BY report_year, crm_cd_desc
"""


def query_incidents(
    spark: SparkSession,
    data: DataLocation,
    *,
    statement: str = STATUS_MIX_SQL,
    source_headers: bool = True,
) -> DataFrame:
    """Run a SQL statement against the ``crime`` view. The default counts incidents by area and status."""
    create_crime_view(spark, data, source_headers=source_headers)
    return spark.sql(statement)


def offence_ranks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank offence descriptions by incident count within each year."""
    return query_incidents(
        spark, data, statement=OFFENCE_RANKS_SQL, source_headers=False
    )


def offences_by_frequency(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count incidents per offence description, sorted by descending count."""
    counts = (
        read_incidents(spark, data)
        .groupBy("crm_cd_desc")
        .agg(count("*").alias("cases"))
    )
    return counts.orderBy(desc("cases"), "crm_cd_desc")


def offence_spellings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the capitalization variants of each offence description, which the reports treat as distinct."""
    spellings = read_incidents(spark, data).groupBy("crm_cd_desc").count()
    return spellings.groupBy(lower("crm_cd_desc").alias("offence")).agg(
        count("*").alias("spellings"), F.sum("count").alias("cases")
    )


def offence_closure_rates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the fraction of incidents solved for each offence description."""
    return (
        read_incidents(spark, data)
        .groupBy("crm_cd_desc")
        .agg(solved_share().alias("solved_rate"))
    )


def area_names(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count incidents by area number and name, to identify areas with multiple names."""
    return (
        read_incidents(spark, data)
        .groupBy("area", "area_name")
        .agg(count("*").alias("cases"))
    )


def area_closure_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the total and solved case counts used to compute the yearly closure rates."""
    return closure_counts(read_incidents(spark, data))


def area_yearbook(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the yearly case counts for each area, sorted by area and year."""
    counts = area_closure_counts(spark, data).select(
        "area_name", "report_year", "cases"
    )
    return counts.orderBy("area_name", "report_year")


def area_volume_ranks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank areas by case count within each year; ties share a rank and leave gaps."""
    rank = F.rank().over(Window.partitionBy("report_year").orderBy(desc("cases")))
    return area_closure_counts(spark, data).select(
        *YEAR_AND_AREA, "cases", rank.alias("volume_rank")
    )


def busiest_years(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank years by descending case count within each area, breaking ties by earliest year."""
    row_number = F.row_number().over(
        Window.partitionBy("area_name").orderBy(desc("cases"), "report_year")
    )
    return area_closure_counts(spark, data).select(
        "area_name", "report_year", "cases", row_number.alias("place")
    )


def gaps_to_best_area(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explode the yearly area lists into ranked rows, each with its closure rate gap to the top-ranked area."""
    best_rate = expr("areas[0].solved_rate AS best_rate")
    ranked_areas = yearly_area_lists(spark, data).select(
        "report_year", best_rate, posexplode("areas")
    )
    return ranked_areas.selectExpr(
        "report_year", "col.*", "pos + 1 AS place", "best_rate - col.solved_rate AS gap"
    )


def area_response_distances(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each area's geolocated incidents and compute their mean distance to the nearest station."""
    incidents = read_located_incidents(spark, data).select("area_name", "lat", "lon")
    by_area = read_stations(spark, data).nearest(incidents).groupBy("area_name")
    return by_area.agg(
        avg("distance_km").alias("mean_km"), count("*").alias("incidents")
    )


def yearly_update_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the distinct updates in the update feed by effective year and change type."""
    updates = read_table(spark, data, "case_updates")
    by_year_and_type = updates.groupBy(
        year("changed_at").alias("change_year"), "change_type"
    )
    return by_year_and_type.agg(count_distinct("update_id").alias("updates"))
