"""Spatial hotspot detection for weapon-related incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from beatledger.functions.dates import filter_and_parse_dates
from beatledger.functions.geo import explode_neighbour_offsets, grid_cell
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.operators.density import density_clusters
from beatledger.operators.ordering import top_per_group
from beatledger.plans.inputs import read_located_weapon_incidents
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation

# Grid cells are about half a kilometre wide.
HOTSPOT_CELLS_PER_DEGREE = 200


def grid_hotspots(
    spark: SparkSession,
    data: DataLocation,
    *,
    count: int = 50,
    cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Return each year's top ``count`` grid cells by density of weapon-related incidents.

    Each cell is scored together with its eight neighbours, so a hotspot on a cell boundary is not split.
    """
    incidents = filter_and_parse_dates(
        read_located_weapon_incidents(spark, data, keywords)
    )
    cell_counts = incidents.groupBy("report_year", *grid_cell(cells_per_degree)).count()
    block_counts = (
        cell_counts.select("*", explode_neighbour_offsets())
        .groupBy(
            "report_year", expr("cell_y + dy AS cell_y"), expr("cell_x + dx AS cell_x")
        )
        .agg(
            expr("sum(if(dy = 0 AND dx = 0, count, 0)) AS incidents"),
            F.sum("count").alias("block_incidents"),
        )
        .filter("incidents > 0")
    )
    density_order = [desc("block_incidents"), desc("incidents"), "cell_y", "cell_x"]
    return top_per_group(block_counts, ["report_year"], density_order, count).select(
        "report_year", "place", "cell_y", "cell_x", "incidents", "block_incidents"
    )


def weapon_hotspot_clusters(
    spark: SparkSession,
    data: DataLocation,
    *,
    radius_km: float = 0.2,
    min_rows: int = 5,
    one_in: int = 1_000,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Find hotspots of arbitrary shape by density-based clustering of weapon-related incidents.

    A location is a core point if at least ``min_rows`` of these incidents, and at least ``1 / one_in``
    of their total, lie within ``radius_km``. Noise points have a null ``cluster_no``.
    """
    incidents = read_located_weapon_incidents(spark, data, keywords)
    weighted_points = materialize(
        incidents.groupBy("lat", "lon").agg(F.count("*").alias("weight"))
    )
    total_incidents = weighted_points.agg(F.sum("weight")).first()[0] or 0
    clusters = density_clusters(
        weighted_points, radius_km, max(min_rows, total_incidents / one_in)
    )
    return clusters.withColumnRenamed("weight", "incidents")
