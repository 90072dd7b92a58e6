"""Yearly rankings of police areas by closure rate.

All incident rows are counted, including duplicates. Unless a job states otherwise, rows without a valid date
are grouped under a null year and rows without an area name under a null area, so none are silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
)

from beatledger.functions.cases import OPEN_STATUSES
from beatledger.operators.cases import YEAR_AND_AREA, closure_counts, rank_areas
from beatledger.scratch import materialize
from beatledger.sources.sinks import Report
from beatledger.sources.tables import DataLocation, read_incidents
from beatledger.sources.views import create_crime_view

_RANKING_COLUMNS = [*YEAR_AND_AREA, "solved_rate", "rate_rank"]
_RANKING_HEADERS = ["Year", "AREA NAME", "Solved_Rate", "Rank"]
_RANKING_ORDER = ["report_year", "rate_rank", "area_name"]

RANKING_SQL = """
WITH rates AS (
    SELECT report_year,
           area_name,
           count_if(array_contains(:open_statuses, status) IS NOT TRUE) / count(*) AS solved_rate
    FROM crime
    GROUP BY report_year, area_name
)
SELECT *, rank() OVER (PARTITION BY report_year ORDER BY solved_rate DESC) AS rate_rank
FROM rates
"""


def _build_ranking(
    spark: SparkSession, data: DataLocation, open_statuses: Sequence[str]
) -> DataFrame:
    counts = closure_counts(read_incidents(spark, data), open_statuses=open_statuses)
    return rank_areas(counts).select(*_RANKING_COLUMNS)


def closure_rate_rank(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    replace: bool = True,
) -> DataFrame:
    """Rank areas by closure rate within each year, and write the CSV report."""
    report = Report(spark, "closure_rate_rank", output_dir, run_id, replace)
    return report.write_csv(
        _build_ranking(spark, data, open_statuses), _RANKING_ORDER, _RANKING_HEADERS
    )


def closure_rate_rank_sql(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    replace: bool = True,
) -> DataFrame:
    """Register the incidents as the ``crime`` view, rank areas with Spark SQL, and write the CSV report."""
    report = Report(spark, "closure_rate_rank_sql", output_dir, run_id, replace)
    create_crime_view(spark, data)
    ranking = spark.sql(RANKING_SQL, args={"open_statuses": lit(list(open_statuses))})
    return report.write_csv(ranking, _RANKING_ORDER, _RANKING_HEADERS)


def closure_rate_ordinal(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    replace: bool = False,
) -> DataFrame:
    """Assign each area a unique rank within its year, breaking ties by name, and write the text report."""
    report = Report(spark, "closure_rate_ordinal", output_dir, run_id, replace)
    rank_window = Window.partitionBy("report_year").orderBy(
        desc("solved_rate"), "area_name"
    )
    ranking = _build_ranking(spark, data, open_statuses).drop("rate_rank")
    ranking = ranking.withColumn("place", row_number().over(rank_window))
    return report.write_text(ranking, ["report_year", "place"])


def yearly_area_lists(
    spark: SparkSession,
    data: DataLocation,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return one row per year with an array of areas and their closure rates, sorted by descending rate."""
    entry = struct((-col("solved_rate")).alias("negated"), "area_name", "solved_rate")
    areas = transform(
        sort_array(collect_list(entry)), lambda area: area.dropFields("negated")
    )
    by_year = _build_ranking(spark, data, open_statuses).groupBy("report_year")
    return by_year.agg(count("*").cast("int").alias("area_count"), areas.alias("areas"))


def closure_rank_movement(
    spark: SparkSession,
    data: DataLocation,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Compare each area's closure rate and rank with the previous calendar year.

    Only rows with a valid date and an area name are counted. The comparison columns are null if the area
    has no rows in the previous year.
    """
    incidents = read_incidents(spark, data).filter("area_name IS NOT NULL")
    ranking = rank_areas(closure_counts(incidents, open_statuses=open_statuses))
    previous_year_window = (
        Window.partitionBy("area_name").orderBy("report_year").rangeBetween(-1, -1)
    )
    year_over_year = ranking.select(
        *_RANKING_COLUMNS,
        F.max("solved_rate").over(previous_year_window).alias("previous_rate"),
        (F.max("rate_rank").over(previous_year_window) - col("rate_rank")).alias(
            "places_gained"
        ),
    )
    return year_over_year.filter("report_year IS NOT NULL")


def closure_rate_adjusted(
    spark: SparkSession,
    data: DataLocation,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Compare each area's solved cases with the number expected from its offence mix.

    The expected closure rate of a row with a valid date is the citywide rate for its offence and year, so
    areas with many hard-to-solve cases are not penalized.
    """
    counts = materialize(
        closure_counts(read_incidents(spark, data), ["crm_cd_desc"], open_statuses)
    )
    citywide_window = Window.partitionBy("report_year", "crm_cd_desc")
    expected = col("cases") * (
        F.sum("solved").over(citywide_window) / F.sum("cases").over(citywide_window)
    )
    return (
        counts.filter("report_year IS NOT NULL")
        .withColumn("expected_solved", expected)
        .groupBy(*YEAR_AND_AREA)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cases", "solved", "expected_solved")
            )
        )
        .withColumn("solved_ratio", try_divide("solved", "expected_solved"))
    )
