"""Searching and ranking offences by their description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from beatledger.functions.dates import filter_and_parse_dates
from beatledger.operators.cases import YEAR_AND_AREA
from beatledger.operators.ordering import top_per_group
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_incidents

PUBLIC_PLACE_VIOLENCE = "(ASSAULT|HOLD-UP).*(STREET|TRANSIT)"


def search_incidents(
    spark: SparkSession,
    data: DataLocation,
    *,
    column: str = "crm_cd_desc",
    pattern: str = PUBLIC_PLACE_VIOLENCE,
) -> DataFrame:
    """Return the incident rows where ``column`` contains a match for the Java regex ``pattern``."""
    matches = read_incidents(spark, data).filter(col(column).rlike(pattern))
    return matches.select(
        *dict.fromkeys(["dr_no", "date_rptd", "area_name", "crm_cd_desc", column])
    )


def top_offences_per_area(
    spark: SparkSession, data: DataLocation, *, count: int = 5
) -> DataFrame:
    """Rank the most frequent offences per area and year, and compare their local and citywide shares.

    A ``location_quotient`` above 1 means that the offence has a larger share in the area than citywide.
    """
    incidents = filter_and_parse_dates(
        read_incidents(spark, data).filter(
            "area_name IS NOT NULL AND crm_cd_desc IS NOT NULL"
        )
    )
    counts = materialize(
        incidents.groupBy(*YEAR_AND_AREA, "crm_cd_desc").agg(
            F.count("*").alias("incidents")
        )
    )
    top_offences = top_per_group(
        counts, YEAR_AND_AREA, [desc("incidents"), "crm_cd_desc"], count
    )
    grouping_keys = {
        "in_area": YEAR_AND_AREA,
        "of_offence": ["report_year", "crm_cd_desc"],
        "in_year": ["report_year"],
    }
    for total_column, keys in grouping_keys.items():
        top_offences = top_offences.join(
            counts.groupBy(*keys).agg(F.sum("incidents").alias(total_column)), keys
        )
    return top_offences.selectExpr(
        *YEAR_AND_AREA,
        "place",
        "crm_cd_desc",
        "incidents",
        "incidents / in_area AS area_share",
        "(incidents / in_area) / (of_offence / in_year) AS location_quotient",
    )
