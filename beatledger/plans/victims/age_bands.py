"""Victim statistics by age group for selected offences.

Offences are selected by a literal, case-sensitive substring match on their description. Each row counts
as one victim, so rows are not deduplicated by report number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, lit, udf

from beatledger.functions.ages import STANDARD_BANDS, AgeBands
from beatledger.functions.cases import solved_share
from beatledger.functions.dates import report_year
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.plans.inputs import read_codes
from beatledger.sources.sinks import Report
from beatledger.sources.tables import DataLocation, read_incidents

AGGRAVATED_ASSAULT = "AGGRAVATED ASSAULT"

# Maps a nullable age to its age group label.
AgeClassifier = Callable[[int | None], str | None]

_OFFENCE_HEADERS = ["Crime Description", "Victim Age Group", "Count"]


def select_victims_by_offence(
    incidents: DataFrame, phrase: str, bands: AgeBands = STANDARD_BANDS
) -> DataFrame:
    """Filter to rows whose offence description contains ``phrase``, and add ``age_group``."""
    return incidents.filter(col("crm_cd_desc").contains(phrase)).withColumn(
        "age_group", bands.column()
    )


def age_band_counts(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: AgeBands = STANDARD_BANDS,
    replace: bool = False,
) -> DataFrame:
    """Count victims per age group, largest first, and write the text report."""
    report = Report(spark, "age_band_counts", output_dir, run_id, replace)
    victims = select_victims_by_offence(read_incidents(spark, data), phrase, bands)
    counts = victims.groupBy("age_group").agg(count("*").alias("victims"))
    return report.write_text(counts, [desc("victims"), "age_group"])


def _write_offence_report(report: Report, partial_counts: DataFrame) -> DataFrame:
    counts = partial_counts.groupBy(
        col("crm_cd_desc").alias("crime_description"), "age_group"
    ).agg(F.sum("count").alias("victims"))
    return report.write_csv(
        counts, [desc("victims"), "crime_description", "age_group"], _OFFENCE_HEADERS
    )


def age_band_counts_by_offence(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: AgeBands = STANDARD_BANDS,
    replace: bool = False,
) -> DataFrame:
    """Count victims per offence description and age group, largest first, and write the CSV report."""
    report = Report(spark, "age_band_counts_by_offence", output_dir, run_id, replace)
    victims = select_victims_by_offence(read_incidents(spark, data), phrase, bands)
    return _write_offence_report(report, victims.withColumn("count", lit(1)))


def age_band_counts_udf(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    classifier: AgeClassifier | None = None,
    replace: bool = False,
) -> DataFrame:
    """Count victims per offence and age group using a Python UDF classifier, and write the CSV report.

    Rows are pre-aggregated, so the UDF runs once per offence and age rather than once per victim.
    The default classifier uses the standard bands.
    """
    report = Report(spark, "age_band_counts_udf", output_dir, run_id, replace)
    classify_udf = udf(
        classifier or STANDARD_BANDS.classifier(), "string", useArrow=True
    )
    age_counts = (
        select_victims_by_offence(read_incidents(spark, data), phrase)
        .groupBy("crm_cd_desc", "vict_age")
        .count()
    )
    return _write_offence_report(
        report, age_counts.withColumn("age_group", classify_udf("vict_age"))
    )


def age_band_cube(
    spark: SparkSession,
    data: DataLocation,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: AgeBands = STANDARD_BANDS,
) -> DataFrame:
    """Build a cube of victim counts by year, area and age group, including all subtotals.

    ``summed_over`` is the grouping ID, a bitmask that distinguishes subtotals from real nulls: 4 if the year is
    rolled up, 2 for the area and 1 for the age group. Subtotals are computed from pre-aggregated counts.
    """
    dimensions = ["report_year", "area_name", "age_group"]
    victims = select_victims_by_offence(
        read_incidents(spark, data), phrase, bands
    ).withColumn("report_year", report_year())
    cube = victims.groupBy(*dimensions).count().cube(*dimensions)
    totals = cube.agg(
        grouping_id().cast("int").alias("summed_over"), F.sum("count").alias("victims")
    )
    return totals.select("summed_over", *dimensions, "victims")


def weapon_closure_by_age_band(
    spark: SparkSession,
    data: DataLocation,
    *,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: AgeBands = STANDARD_BANDS,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Compare the closure rates of armed and unarmed cases for each victim age group."""
    weapon_codes = read_codes(spark, data, keywords)
    victims = weapon_codes.flag(
        select_victims_by_offence(read_incidents(spark, data), phrase, bands), "armed"
    )
    stats = victims.groupBy("age_group", "armed").agg(
        count("*").alias("cases"), solved_share().alias("solved_rate")
    )
    return stats.withColumn(
        "group_share",
        col("cases") / F.sum("cases").over(Window.partitionBy("age_group")),
    )
