"""Distances from incidents to existing stations, for coverage planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
)

from beatledger.functions.geo import chord_between, arc_to_chord_km, to_point
from beatledger.functions.text import normalize_name
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.operators.ordering import top_per_group
from beatledger.operators.proximity import pairs_within
from beatledger.plans.inputs import read_located_incidents, read_codes, read_stations
from beatledger.sources.tables import DataLocation

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def area_station_distances(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the minimum, mean and maximum distance from each area's incidents to every station.

    Distances are computed once per address, weighted by its row count, and partially aggregated in the
    task that computes them.
    """
    addresses = (
        read_located_incidents(spark, data).groupBy("area_name", "lat", "lon").count()
    )
    distances = read_stations(spark, data).all_distances(addresses)
    return distances.groupBy("area_name", col("site").alias("division")).agg(
        F.sum("count").alias("pair_count"),
        F.min("distance_km").alias("min_km"),
        expr("sum(count * distance_km) / sum(count)").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
    )


def station_radius_counts(
    spark: SparkSession,
    data: DataLocation,
    *,
    radii_km: Sequence[int] = (1, 2, 5),
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Count total and weapon-related reports within each radius of every station, not just the nearest."""
    stations = read_stations(spark, data).rows
    incidents = read_located_incidents(spark, data).filter("dr_no IS NOT NULL")
    incidents = (
        read_codes(spark, data, keywords)
        .flag(incidents, "armed")
        .select("dr_no", "armed", to_point().alias("point"))
    )
    station_points = stations.select(
        "site", to_point("site_lat", "site_lon").alias("other_point")
    )
    min_distances = (
        pairs_within(incidents, station_points, max(radii_km))
        .withColumn("chord", chord_between("point", "other_point"))
        .groupBy("site", "dr_no")
        .agg(
            F.min("chord").alias("chord"),
            expr("min(if(armed, chord, NULL))").alias("armed_chord"),
        )
    )
    radius_counts = (
        struct(
            lit(radius).alias("radius_km"),
            count_if(col("chord") <= arc_to_chord_km(radius)).alias("incidents"),
            count_if(col("armed_chord") <= arc_to_chord_km(radius)).alias(
                "weapon_incidents"
            ),
        )
        for radius in radii_km
    )
    with_all_stations = min_distances.unionByName(
        stations.select("site"), allowMissingColumns=True
    )
    counts = with_all_stations.groupBy(col("site").alias("division")).agg(
        array(*radius_counts).alias("rings")
    )
    return counts.select("division", inline("rings"))


def station_closure_impact(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the fallback stations for each station's reports if it closed, with current and fallback mean distances."""
    stations = read_stations(spark, data, named_only=True)
    incidents = (
        read_located_incidents(spark, data)
        .filter("dr_no IS NOT NULL")
        .select("dr_no", "lat", "lon")
    )
    # A report's two nearest stations are always in the union of the two nearest stations of each of its rows.
    distances = (
        stations.two_nearest(incidents)
        .groupBy("dr_no", "site")
        .agg(F.min("distance_km").alias("km"))
    )
    distance_window = Window.partitionBy("dr_no").orderBy("km", "site")
    ranked_stations = top_per_group(
        distances, ["dr_no"], ["km", "site"], 2
    ).withColumns(
        {
            "fallback_division": lead("site").over(distance_window),
            "fallback_km": lead("km").over(distance_window),
        }
    )
    return (
        ranked_stations.filter("place = 1")
        .groupBy(col("site").alias("division"), "fallback_division")
        .agg(
            count("*").alias("incidents"),
            avg("km").alias("mean_km"),
            avg("fallback_km").alias("mean_fallback_km"),
        )
    )


def jurisdiction_mismatch(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the area that recorded each incident with the station nearest to it.

    A large share for a station whose name differs from the area's suggests that its boundaries need review.
    """
    incidents = read_located_incidents(spark, data).select("area_name", "lat", "lon")
    assigned = read_stations(spark, data).nearest(incidents)
    counts = assigned.groupBy("area_name", col("site").alias("division")).agg(
        count("*").alias("incidents")
    )
    return counts.withColumns(
        {
            "area_share": col("incidents")
            / F.sum("incidents").over(Window.partitionBy("area_name")),
            "same_name": coalesce(
                normalize_name("area_name") == normalize_name("division"), lit(False)
            ),
        }
    )


def approx_distance_quantiles(
    spark: SparkSession, data: DataLocation, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the median and tail percentiles of nearest-station distance, which are robust to outliers."""
    assigned = read_stations(spark, data).nearest(
        read_located_incidents(spark, data).select("lat", "lon")
    )
    quantiles = percentile_approx(
        "distance_km", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return assigned.groupBy(col("site").alias("division")).agg(
        count("*").alias("incidents"),
        *(
            quantiles[index].alias(f"p{percent}_km")
            for index, percent in enumerate(percents)
        ),
    )
