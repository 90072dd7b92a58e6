"""Drill-down views of the ZIP code statistics used by the income reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from beatledger.functions.numbers import parse_dollar_amount, parse_number
from beatledger.functions.text import strip_whitespace
from beatledger.plans.income.per_person import has_household_size, join_by_zip_code
from beatledger.plans.income.zones import read_zone_centres
from beatledger.plans.inputs import read_stations
from beatledger.sources.tables import DataLocation, read_table


def household_incomes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each raw income string with its parsed amount, which is null if parsing fails."""
    income = read_table(spark, data, "zip_income")
    return income.select(
        "zip_code",
        "estimated_median_income",
        parse_dollar_amount().alias("median_income"),
    )


def usable_household_sizes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the census rows used by the income report: those with a non-null, non-zero household size."""
    census = read_table(spark, data, "zip_census")
    return census.filter(has_household_size()).select(
        "zip_code", "average_household_size"
    )


def census_income_pairs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join household sizes to incomes on ZIP code, without filtering on household size."""
    return join_by_zip_code(
        read_table(spark, data, "zip_census"), read_table(spark, data, "zip_income")
    )


def household_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate households per census row as population / household size, or null if the size is null or 0."""
    households = try_divide("total_population", "average_household_size").alias(
        "households"
    )
    return read_table(spark, data, "zip_census").select("zip_code", households)


def zip_codes_as_numbers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Check whether each census ZIP code round-trips through the integer cast that schema inference would apply."""
    zip_codes = read_table(spark, data, "zip_census").select(
        "zip_code", parse_number("zip_code", "int").alias("number")
    )
    return zip_codes.withColumn(
        "survives", col("number").cast("string").eqNullSafe(col("zip_code"))
    )


def trimmed_zip_codes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Preview the income table's ZIP codes with whitespace trimmed and blank codes dropped."""
    income = read_table(spark, data, "zip_income")
    return income.select(
        "zip_code", strip_whitespace("zip_code").alias("trimmed")
    ).filter("trimmed != ''")


def zip_directory(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the distinct ZIP code and community pairs, sorted lexicographically."""
    zip_communities = (
        read_table(spark, data, "zip_income").select("zip_code", "community").distinct()
    )
    return zip_communities.orderBy("zip_code", "community")


def map_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Union the postal zone centres and the stations into one map layer of labelled points."""
    zones = read_zone_centres(spark, data).selectExpr(
        "'zone' AS kind", "zip_code AS label", "lat", "lon"
    )
    return zones.union(read_stations(spark, data).rows.select(lit("station"), "*"))
