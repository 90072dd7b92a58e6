"""Jobs that parse the MO codebook and match incident reports against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    when,
)

from beatledger.functions.cases import is_solved
from beatledger.functions.codes import token_set
from beatledger.functions.text import contains_any_keyword
from beatledger.operators.codebook import WEAPON_KEYWORDS, codebook_entries
from beatledger.plans.inputs import read_codes
from beatledger.sources.tables import DataLocation, read_incidents, read_table


def parse_codebook(
    spark: SparkSession,
    data: DataLocation,
    *,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Parse codebook lines into codes and descriptions, flagging the weapon-related ones."""
    entries = codebook_entries(read_table(spark, data, "mo_codes"))
    return entries.withColumn(
        "is_weapon", contains_any_keyword("description", keywords)
    )


def incidents_with_codes(
    spark: SparkSession,
    data: DataLocation,
    *,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Select the incident rows with an MO code whose codebook description contains any of the keywords."""
    incidents = read_incidents(spark, data).select(
        "dr_no", "date_rptd", "area_name", "mocodes"
    )
    return read_codes(spark, data, keywords).filter(incidents)


def codes_to_pattern(
    spark: SparkSession,
    data: DataLocation,
    *,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Build a whole-word regex from the weapon codes for use in other tools, and count the matching rows.

    The pattern is null if no codes are selected, since an empty alternation would match every report.
    """
    selection = read_codes(spark, data, keywords)
    match_count = selection.filter(read_incidents(spark, data).select("mocodes")).agg(
        count("*")
    )
    alternatives = array_join(sort_array(collect_list("mo_code")), "|")
    pattern = when(count("*") > 0, concat(lit(r"\b("), alternatives, lit(r")\b")))
    summary = selection.codes.agg(
        pattern.alias("search_pattern"), count("*").alias("code_count")
    )
    return summary.withColumn("matching_rows", match_count.scalar())


def mo_code_usage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count how often each MO code is used, including unknown codes and unused codebook entries."""
    incident_codes = read_incidents(spark, data).select(
        is_solved().alias("solved"), explode(token_set()).alias("mo_code")
    )
    usage_counts = incident_codes.groupBy("mo_code").agg(
        count("*").alias("incident_rows"), count_if("solved").alias("solved_rows")
    )
    entries_by_code = codebook_entries(read_table(spark, data, "mo_codes")).groupBy(
        "mo_code"
    )
    known_codes = entries_by_code.agg(
        lit(True).alias("in_codebook"), F.min("description").alias("description")
    )
    return known_codes.join(usage_counts, "mo_code", "full").fillna(
        {"in_codebook": False, "incident_rows": 0, "solved_rows": 0}
    )
