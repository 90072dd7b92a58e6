"""Postal zone population and income, spatially joined to nearby incidents and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from beatledger.functions.cases import is_solved
from beatledger.functions.geo import has_valid_coordinates
from beatledger.functions.numbers import parse_dollar_amount, is_finite
from beatledger.operators.ordering import min_row_per_group, number_rows
from beatledger.operators.site_tree import search_site_tree
from beatledger.plans.inputs import read_located_incidents, read_stations
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_table

# An incident farther than this from every zone centre is treated as outside the city.
MAX_ZONE_DISTANCE_KM = 10.0


def read_zone_centres(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the zone centres with a ZIP code and valid coordinates. ZIP codes and centres are many-to-many."""
    return read_table(spark, data, "zip_centers").filter(
        col("zip_code").isNotNull() & has_valid_coordinates()
    )


def build_zone_profiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate population and income per person to one row per ZIP code, even if the sources have duplicates.

    Population is the maximum positive value. Income per person is the mean parseable household income divided
    by the mean positive, finite household size. Either is null if the ZIP code lacks valid inputs for it.
    """
    household_size = col("average_household_size")
    census = read_table(spark, data, "zip_census").select(
        "zip_code",
        expr("if(total_population > 0, bigint(total_population), NULL) AS population"),
        when((household_size > 0) & is_finite(household_size), household_size).alias(
            "household_size"
        ),
    )
    income = read_table(spark, data, "zip_income").select(
        "zip_code", parse_dollar_amount().alias("income")
    )
    zip_stats = census.unionByName(income, allowMissingColumns=True).filter(
        "zip_code IS NOT NULL"
    )
    return zip_stats.groupBy("zip_code").agg(
        F.max("population").alias("population"),
        try_divide(avg("income"), avg("household_size")).alias("income_per_person"),
    )


def _count_zone_incidents(
    spark: SparkSession, data: DataLocation, reach_km: float
) -> DataFrame:
    """Count total and solved incidents by nearest zone, returning every ZIP code with a centre and its profile."""
    centres = read_zone_centres(spark, data)
    locations = read_located_incidents(spark, data).groupBy("lat", "lon")
    locations = locations.agg(
        count("*").alias("incidents"), count_if(is_solved()).alias("solved")
    )
    sites = centres.selectExpr("zip_code AS site", "lat AS site_lat", "lon AS site_lon")
    assigned = search_site_tree(locations, sites, reach_km).selectExpr(
        "site AS zip_code", "incidents", "solved"
    )
    counts = assigned.union(centres.selectExpr("zip_code", "0", "0")).groupBy(
        "zip_code"
    )
    counts = counts.agg(
        F.sum("incidents").alias("incidents"), F.sum("solved").alias("solved")
    )
    return counts.hint("merge").join(
        build_zone_profiles(spark, data), "zip_code", "left"
    )


def zip_crime_rates(
    spark: SparkSession, data: DataLocation, *, reach_km: float = MAX_ZONE_DISTANCE_KM
) -> DataFrame:
    """Assign incidents to the nearest postal zone, and return each zone's rate per 1,000 residents and income."""
    zones = _count_zone_incidents(spark, data, reach_km)
    rate_expr = "1000 * incidents / population AS incidents_per_1000"
    return zones.selectExpr(
        "zip_code", "incidents", "population", rate_expr, "income_per_person"
    )


def income_decile_crime(
    spark: SparkSession, data: DataLocation, *, reach_km: float = MAX_ZONE_DISTANCE_KM
) -> DataFrame:
    """Compare incident rates and closure rates across income deciles of postal zones.

    Zones with a null population or income are still assigned incidents, but are excluded from the deciles.
    """
    zones = materialize(
        _count_zone_incidents(spark, data, reach_km).dropna(
            subset=["population", "income_per_person"]
        )
    )
    # Round to six decimals so that floating-point error in the means does not break ties between equal incomes.
    ranked_zones = number_rows(
        zones, [F.round("income_per_person", 6), "zip_code"], "place"
    )
    decile = expr(f"int(10 * (place - 1) div {max(zones.count(), 1)}) + 1").alias(
        "decile"
    )
    return ranked_zones.groupBy(decile).agg(
        count("*").alias("zip_count"),
        F.sum("population").alias("population"),
        F.sum("incidents").alias("incidents"),
        (1000 * F.sum("incidents") / F.sum("population")).alias("incidents_per_1000"),
        try_divide(F.sum("solved"), F.sum("incidents")).alias("solved_rate"),
    )


def station_catchment_income(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate postal zone population and income per person by nearest station.

    Income is the population-weighted mean over the zones with a non-null income.
    """
    distances = read_stations(spark, data).nearest(read_zone_centres(spark, data))
    catchments = min_row_per_group(distances, ["zip_code"], ["distance_km", "site"])
    zones = catchments.hint("merge").join(
        build_zone_profiles(spark, data), "zip_code", "left"
    )
    weight = when(col("income_per_person").isNotNull(), col("population"))
    return zones.groupBy(col("site").alias("division")).agg(
        count("*").alias("zip_count"),
        coalesce(F.sum("population"), lit(0)).alias("population"),
        try_divide(F.sum(weight * col("income_per_person")), F.sum(weight)).alias(
            "income_per_person"
        ),
    )
