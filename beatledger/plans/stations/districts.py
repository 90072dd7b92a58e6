"""Districts that balance the incident load across stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, collect_list, transform

from beatledger.functions import literal_rows, evaluate_once
from beatledger.functions.geo import haversine_km
from beatledger.operators.joins import spread
from beatledger.operators.transport import allocate_rows
from beatledger.plans.inputs import read_located_incidents, read_stations
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, create_local_df

_SCHEMA = (
    "lat double, lon double, division string, incidents bigint, distance_km double"
)


def _distance_to(division: Column) -> Column:
    return array_min(
        transform(
            division["positions"],
            lambda site: haversine_km("lat", "lon", site[0], site[1]),
        )
    )


def balanced_station_districts(
    spark: SparkSession,
    data: DataLocation,
    *,
    overload_percent: int = 20,
    reach_km: float = 50.0,
    tolerance: float = 0.015,
) -> DataFrame:
    """Allocate incident addresses to stations, minimizing total distance subject to a capacity limit.

    Stations with the same name form a division, whose distance is that of its nearest station. Each division's
    capacity is ``overload_percent`` above an even share, rounded up, and the total distance is guaranteed to be at
    most ``1 + tolerance`` times the optimum. An address with many incidents may be split across divisions. Incidents
    more than ``reach_km`` from every named station are excluded as coordinate outliers.
    """
    if overload_percent < 0 or tolerance < 0:
        raise ValueError("The overload and the tolerance must not be negative.")
    stations = read_stations(spark, data, named_only=True).rows
    divisions = sorted(
        stations.groupBy("site")
        .agg(collect_list(array("site_lat", "site_lon")))
        .collect()
    )
    divisions_array = literal_rows(
        divisions, "name string, positions array<array<double>>"
    )
    addresses = spread(
        read_located_incidents(spark, data).groupBy("lat", "lon").count(), "lat", "lon"
    )
    with_costs = addresses.withColumn(
        "costs", evaluate_once(transform(divisions_array, _distance_to))
    )
    addresses = materialize(with_costs.filter(array_min("costs") <= reach_km))
    total_incidents = addresses.agg(F.sum("count")).first()[0]
    if not total_incidents:
        return create_local_df(spark, [], _SCHEMA)
    capacity = -(-total_incidents * (100 + overload_percent) // (100 * len(divisions)))
    return allocate_rows(
        addresses, ["lat", "lon"], len(divisions), capacity, tolerance
    ).select(
        "lat",
        "lon",
        divisions_array[col("destination")]["name"].alias("division"),
        col("amount").alias("incidents"),
        col("cost").alias("distance_km"),
    )
