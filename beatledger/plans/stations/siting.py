"""Site selection for relocated and new stations.

Both jobs make multiple passes over the incidents, so they first aggregate them to a ``count`` per address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from beatledger.functions.geo import chord_between, arc_to_chord_km, grid_cell, to_point
from beatledger.operators.joins import spread
from beatledger.operators.nearest import Sites
from beatledger.operators.ordering import number_rows
from beatledger.operators.proximity import pairs_within
from beatledger.plans.inputs import read_located_incidents, read_stations
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, create_local_df

_CELL_KEYS = ["cell_y", "cell_x"]


def station_relocation(
    spark: SparkSession,
    data: DataLocation,
    *,
    iterations: int = 10,
    reach_km: float = 50.0,
) -> DataFrame:
    """Suggest better sites by iteratively moving each station to the centroid of its assigned incidents.

    Uses Lloyd's algorithm with great-circle assignment, initialized from the current positions, which are
    numbered from south to north. Incidents more than ``reach_km`` from all of them are excluded as
    coordinate outliers. A site with no incidents keeps its position.
    """
    positions = (
        read_stations(spark, data).rows.select("site_lat", "site_lon").distinct()
    )
    sites = Sites(number_rows(positions, positions.columns, "site"))
    addresses = read_located_incidents(spark, data).groupBy("lat", "lon").count()
    addresses_in_range = sites.nearest(addresses).filter(col("distance_km") <= reach_km)
    addresses = materialize(addresses_in_range.select(*addresses.columns))

    for _ in range(iterations):
        centroids = _summarize_catchments(sites, addresses).selectExpr(
            "site",
            "coalesce(mean_lat, site_lat) AS site_lat",
            "coalesce(mean_lon, site_lon) AS site_lon",
        )
        sites = Sites(centroids)
    return _summarize_catchments(sites, addresses).selectExpr(
        "int(site) AS site_no",
        "site_lat AS lat",
        "site_lon AS lon",
        "incidents",
        "mean_km",
    )


def _summarize_catchments(sites: Sites, addresses: DataFrame) -> DataFrame:
    """Return every site with the count, centroid and mean distance of the incidents nearest to it."""

    def weighted_mean(column: str) -> Column:
        return expr(f"sum(count * {column}) / sum(count)")

    assigned = sites.nearest(addresses).unionByName(
        sites.rows, allowMissingColumns=True
    )
    return assigned.groupBy("site").agg(
        F.max("site_lat").alias("site_lat"),
        F.max("site_lon").alias("site_lon"),
        coalesce(F.sum("count"), lit(0)).alias("incidents"),
        weighted_mean("lat").alias("mean_lat"),
        weighted_mean("lon").alias("mean_lon"),
        weighted_mean("distance_km").alias("mean_km"),
    )


def new_station_sites(
    spark: SparkSession,
    data: DataLocation,
    *,
    count: int = 5,
    radius_km: float = 2.0,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Greedily select new station sites that cover the most uncovered incidents within ``radius_km``.

    Candidates are the centres of the grid cells that contain an incident. Marginal gains are computed once,
    then updated incrementally by subtracting the incidents covered by each selected site. Selection stops
    early if no candidate adds coverage.
    """
    addresses = materialize(
        spread(
            read_located_incidents(spark, data).groupBy("lat", "lon").count(),
            "lat",
            "lon",
        )
    )
    cell_centre = to_point(
        *(f"({axis} + 0.5D) / {cells_per_degree}" for axis in _CELL_KEYS)
    )
    cells = addresses.select(*grid_cell(cells_per_degree)).distinct()
    candidates = materialize(cells.withColumn("other_point", cell_centre))

    stations = read_stations(spark, data)
    if not stations.is_empty:
        addresses = stations.nearest(addresses).filter(col("distance_km") > radius_km)
    uncovered = materialize(addresses.select("count", to_point().alias("point")))

    selected_sites = []
    gains = pairs_within(uncovered, candidates, radius_km).select(*_CELL_KEYS, "count")
    while len(selected_sites) < count:
        gains = materialize(
            gains.groupBy(*_CELL_KEYS)
            .agg(F.sum("count").alias("count"))
            .filter("count > 0")
        )
        best_candidate = gains.orderBy(desc("count"), *_CELL_KEYS).first()
        if best_candidate is None:
            break
        selected_sites.append((len(selected_sites) + 1, *best_candidate))
        with_site = uncovered.withColumns(
            {axis: lit(best_candidate[axis]) for axis in _CELL_KEYS}
        ).withColumn("site", cell_centre)
        within_radius = chord_between("point", "site") <= arc_to_chord_km(radius_km)
        newly_covered = with_site.filter(within_radius).select(
            (-col("count")).alias("count"), "point"
        )
        uncovered = with_site.filter(~within_radius).select("count", "point")
        gains = gains.union(
            pairs_within(newly_covered, candidates, radius_km).select(
                *_CELL_KEYS, "count"
            )
        )
    return create_local_df(
        spark,
        selected_sites,
        "pick_no int, cell_y bigint, cell_x bigint, newly_covered bigint",
    )
