"""Input readers shared by jobs across several packages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatledger.functions.geo import has_valid_coordinates
from beatledger.operators.codebook import CodeSelection
from beatledger.operators.nearest import Sites
from beatledger.sources.tables import DataLocation, read_incidents, read_table


def read_stations(
    spark: SparkSession, data: DataLocation, *, named_only: bool = False
) -> Sites:
    """Read the stations that have coordinates."""
    stations = read_table(spark, data, "stations")
    return station_sites(
        stations.filter("division IS NOT NULL") if named_only else stations
    )


def station_sites(stations: DataFrame) -> Sites:
    """Convert a stations table to ``Sites`` named by division; ``y`` is the latitude."""
    return Sites(stations, name="division", lat="y", lon="x")


def read_codes(
    spark: SparkSession, data: DataLocation, keywords: Sequence[str]
) -> CodeSelection:
    """Read the MO codes whose codebook description contains any of the keywords."""
    return CodeSelection(read_table(spark, data, "mo_codes"), keywords)


def read_located_incidents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the incident rows with valid coordinates."""
    return read_incidents(spark, data).filter(has_valid_coordinates())


def read_located_weapon_incidents(
    spark: SparkSession, data: DataLocation, keywords: Sequence[str]
) -> DataFrame:
    """Read the incident rows with valid coordinates and an MO code whose description matches a keyword."""
    return read_codes(spark, data, keywords).filter(read_located_incidents(spark, data))
