"""Assignment of incidents to their nearest station.

Rows are deduplicated by report number, keeping the smallest distance. Rows with a null report number
count as a single report. Distance ties are broken by station name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from beatledger.functions.geo import has_valid_coordinates
from beatledger.operators.codebook import WEAPON_KEYWORDS, CodeSelection
from beatledger.operators.nearest import DistanceFunction, Sites
from beatledger.operators.ordering import min_row_per_group
from beatledger.plans.inputs import (
    read_located_incidents,
    read_codes,
    read_stations,
    station_sites,
)
from beatledger.sources.schemas import PERIODS
from beatledger.sources.sinks import Report
from beatledger.sources.tables import (
    DataLocation,
    union_by_name,
    read_csv_table,
    read_incidents,
    table_path,
)
from beatledger.sources.text_files import read_lines

KM_PER_DEGREE = 111.195


def select_nearest_per_report(distances: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``distance_km`` for each ``dr_no``, breaking ties by ``site``."""
    nearest = min_row_per_group(distances, ["dr_no"], ["distance_km", "site"])
    return nearest.select("dr_no", col("site").alias("division"), "distance_km")


def assign_weapon_reports(
    incidents: DataFrame, stations: Sites, weapon_codes: CodeSelection
) -> DataFrame:
    """Return each report's nearest ``division`` and ``distance_km``, using rows with valid coordinates and a selected code."""
    weapon_incidents = weapon_codes.filter(
        incidents.filter(has_valid_coordinates())
    ).select("dr_no", "lat", "lon")
    return select_nearest_per_report(stations.nearest(weapon_incidents))


def _write_station_report(report: Report, assigned: DataFrame) -> DataFrame:
    station_stats = assigned.groupBy("division").agg(
        avg("distance_km").alias("average_crime_distance"),
        count("*").alias("incident_count"),
    )
    return report.write_csv(station_stats, [desc("incident_count"), "division"])


def nearest_station_stats(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
    replace: bool = False,
) -> DataFrame:
    """Count the weapon-related incidents nearest to each station, and write the CSV report.

    The report includes their mean distance in km and is sorted by descending incident count.
    """
    report = Report(spark, "nearest_station_stats", output_dir, run_id, replace)
    stations = read_stations(spark, data)
    weapon_codes = read_codes(spark, data, keywords)
    return _write_station_report(
        report,
        assign_weapon_reports(read_incidents(spark, data), stations, weapon_codes),
    )


def nearest_station_stats_csv(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
    replace: bool = False,
) -> DataFrame:
    """Write the nearest-station report directly from CSV files and the codebook text file."""
    report = Report(spark, "nearest_station_stats_csv", output_dir, run_id, replace)
    columns = ["dr_no", "mocodes", "lat", "lon"]
    incidents = union_by_name(
        {table: read_csv_table(spark, data, table, columns) for table in PERIODS}
    )
    stations = station_sites(
        read_csv_table(spark, data, "stations", ["division", "y", "x"])
    )
    weapon_codes = CodeSelection(
        read_lines(spark, table_path(data, "mo_codes", "txt"), "code_line"), keywords
    )
    return _write_station_report(
        report, assign_weapon_reports(incidents, stations, weapon_codes)
    )


def nearest_stations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the nearest station and its distance for every report with valid coordinates, with no distance limit."""
    incidents = read_located_incidents(spark, data).select("dr_no", "lat", "lon")
    return select_nearest_per_report(read_stations(spark, data).nearest(incidents))


def manhattan_measure(km_per_degree: float = KM_PER_DEGREE) -> DistanceFunction:
    """Return a function that computes Manhattan distance in km on a north-south, east-west grid."""
    return lambda lat, lon, site_lat, site_lon: km_per_degree * (
        np.abs(lat - site_lat) + np.abs(lon - site_lon) * np.cos(np.radians(site_lat))
    )


def nearest_stations_by_measure(
    spark: SparkSession,
    data: DataLocation,
    *,
    measure: Callable | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Aggregate reports by nearest station using a custom distance function (Manhattan by default).

    ``measure(lat, lon, station_lat, station_lon)`` receives finite floats, never null. If it supports
    NumPy arrays, set ``vectorized=True`` to call it on whole arrays, which is much faster.
    """
    if measure is None:
        measure = manhattan_measure()
    elif not vectorized:
        measure = np.vectorize(measure, otypes=[float])
    incidents = read_located_incidents(spark, data).select("dr_no", "lat", "lon")
    assigned = select_nearest_per_report(
        read_stations(spark, data).nearest_by(incidents, measure)
    )
    return assigned.groupBy("division").agg(
        count("*").alias("incident_count"),
        avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
    )
