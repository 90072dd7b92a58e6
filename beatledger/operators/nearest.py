"""Assign rows with ``lat`` and ``lon`` to sites such as police stations.

A short list of sites is inlined into the query plan, so rows are assigned map-side, without a join
or a shuffle. Longer lists stay distributed and are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    inline,
    lit,
    pandas_udf,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from beatledger.functions import literal_rows, evaluate_once
from beatledger.functions.geo import AXES, haversine_km, to_point_tuple, to_point
from beatledger.functions.numbers import is_finite
from beatledger.operators.joins import lookup_join, spread
from beatledger.operators.ordering import min_row_per_group
from beatledger.operators.site_tree import search_site_tree
from beatledger.scratch import materialize
from beatledger.session import get_parallelism
from beatledger.sources.tables import create_local_df

# Maximum number of sites to inline into the plan. With more, the generated method exceeds the JVM's
# size limit for JIT compilation.
INLINE_SITES = 48

# The distance from (lat, lon) to (site_lat, site_lon), for NumPy arrays that broadcast together.
DistanceFunction = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray
]

# Floating-point error may misorder scores closer than this, so great-circle distances break the tie.
_TIE_TOLERANCE_KM2 = 1e-6


def _site_distance_struct(site: Column) -> Column:
    distance = haversine_km("lat", "lon", site["site_lat"], site["site_lon"])
    return struct(distance.alias("distance_km"), site["site"].alias("site"))


class Sites:
    """Nearest-site lookup over the distinct ``site``, ``site_lat``, ``site_lon`` rows with finite coordinates.

    A name may have several positions, and several names may share a position. The methods take rows with
    finite ``lat`` and ``lon`` and add the columns ``site`` and ``distance_km``. Ties are broken by ascending
    name, nulls first. If there are no sites, the result is empty.
    """

    def __init__(
        self,
        df: DataFrame,
        name: str = "site",
        lat: str = "site_lat",
        lon: str = "site_lon",
    ):
        valid_sites = df.where(is_finite(lat) & is_finite(lon)).select(name, lat, lon)
        valid_sites = valid_sites.toDF("site", "site_lat", "site_lon")
        head_rows = valid_sites.take(INLINE_SITES + 1)
        if len(head_rows) > INLINE_SITES:
            valid_sites = materialize(valid_sites.distinct())
            head_rows = valid_sites.take(INLINE_SITES + 1)
        self.is_empty = not head_rows
        self.rows = valid_sites
        self._schema = valid_sites.schema.toNullable().toDDL()
        self._inline = None
        if len(head_rows) <= INLINE_SITES:
            self._inline = sorted(
                set(head_rows), key=lambda row: (row.site is not None, *row)
            )
            self.rows = create_local_df(df.sparkSession, self._inline, self._schema)

    def nearest(self, df: DataFrame) -> DataFrame:
        """Return each row once, with its nearest site by great-circle distance."""
        if self.is_empty:
            return self.all_distances(df)
        if self._inline is None:
            return self._by_position(
                df, lambda positions: search_site_tree(positions, self.rows)
            )
        # Deduplicate sites by position, keeping the name that sorts first since ties resolve to it.
        sites = list({site[1:]: site for site in reversed(self._inline)}.values())
        site_array = literal_rows(sites, self._schema)
        other_scores = "array_remove(_scores, _best)"
        is_unambiguous = f"size({other_scores}) = {len(sites) - 1} AND array_min({other_scores}) > _best + {_TIE_TOLERANCE_KM2}D"
        best_index = evaluate_once(
            expr(f"if({is_unambiguous}, int(array_position(_scores, _best)), NULL)")
        ).alias("_place")
        indexed = (
            self._scored(df, sites)
            .withColumn("_best", array_min("_scores"))
            .select(*df.columns, best_index)
        )
        by_score = when(
            col("_place").isNotNull(),
            _site_distance_struct(element_at(site_array, col("_place"))),
        )
        nearest_site = coalesce(
            by_score, array_min(transform(site_array, _site_distance_struct))
        )
        return indexed.select(*df.columns, inline(array(nearest_site))).select(
            *df.columns, "site", "distance_km"
        )

    def two_nearest(self, df: DataFrame) -> DataFrame:
        """Pair each row with at least its nearest site and the nearest with another name. Names must not be null."""

        def find_two_nearest(positions: DataFrame) -> DataFrame:
            first = materialize(search_site_tree(positions, self.rows))
            exclusions = first.select("lat", "lon", col("site").alias("taken"))
            return first.unionByName(
                search_site_tree(exclusions, self.rows, other_than="taken").drop(
                    "taken"
                )
            )

        if self._inline is None:
            return self._by_position(df, find_two_nearest)
        position_counts = Counter(site.site for site in self._inline)
        if len(position_counts) < 2:
            return self.nearest(df)
        # Only other positions of the nearest name can rank ahead of the second-nearest name.
        score_cutoff = evaluate_once(
            sort_array("_scores")[max(position_counts.values())] + _TIE_TOLERANCE_KM2
        )
        candidates = F.filter(
            self._as_array(), lambda _, index: col("_scores")[index] <= col("_limit")
        )
        scored = self._scored(df, self._inline).withColumn("_limit", score_cutoff)
        return scored.select(
            "*", inline(transform(candidates, _site_distance_struct))
        ).select(*df.columns, "site", "distance_km")

    def all_distances(self, df: DataFrame) -> DataFrame:
        """Cross join rows with all sites, for results that need the distance to every site."""
        distance = haversine_km("lat", "lon", "site_lat", "site_lon")
        return self._with_every_site(df).select(
            *df.columns, "site", distance.alias("distance_km")
        )

    def nearest_by(self, df: DataFrame, measure: DistanceFunction) -> DataFrame:
        """Return each row once, with its nearest site according to the distance function ``measure``.

        The function is arbitrary, so each distinct position is compared with every site, in Arrow batches.
        """
        return self._by_position(
            df, lambda positions: self._closest_by(positions, measure)
        )

    def _closest_by(self, df: DataFrame, measure: DistanceFunction) -> DataFrame:
        if not self._inline:

            @pandas_udf("double")
            def distance_udf(
                lat: pd.Series,
                lon: pd.Series,
                other_lat: pd.Series,
                other_lon: pd.Series,
            ) -> pd.Series:
                return pd.Series(
                    measure(
                        lat.to_numpy(),
                        lon.to_numpy(),
                        other_lat.to_numpy(),
                        other_lon.to_numpy(),
                    )
                )

            distance_km = distance_udf("lat", "lon", "site_lat", "site_lon").alias(
                "distance_km"
            )
            pairs = self._with_every_site(df).select(*df.columns, "site", distance_km)
            return min_row_per_group(pairs, df.columns, ["distance_km", "site"])

        site_lat, site_lon = np.array([site[1:] for site in self._inline]).T

        @pandas_udf("place int, distance_km double")
        def nearest_udf(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
            distances = measure(
                lat.to_numpy()[:, None], lon.to_numpy()[:, None], site_lat, site_lon
            )
            return pd.DataFrame(
                {
                    "place": distances.argmin(axis=1),
                    "distance_km": distances.min(axis=1),
                }
            )

        site = self._as_array()[col("_closest.place")]["site"].alias("site")
        return df.withColumn("_closest", nearest_udf("lat", "lon")).select(
            *df.columns, site, "_closest.distance_km"
        )

    @staticmethod
    def _by_position(
        df: DataFrame, assign_sites: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        joined = lookup_join(
            df,
            assign_sites(df.select("lat", "lon").distinct()),
            ["lat", "lon"],
            "inner",
        )
        return joined.select(*df.columns, "site", "distance_km")

    def _as_array(self) -> Column:
        return literal_rows(self._inline, self._schema)

    def _with_every_site(self, df: DataFrame) -> DataFrame:
        if self._inline is not None:
            return df.select("*", inline(self._as_array()))
        # Salt the rows and replicate the sites for each salt value, so neither side has to fit in memory.
        num_salts = 4 * get_parallelism(df.sparkSession)
        salted = df.withColumn(
            "_lane", pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
        )
        replicated_sites = self.rows.withColumn(
            "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return (
            spread(salted, "_lane")
            .hint("merge")
            .join(replicated_sites, "_lane")
            .drop("_lane")
        )

    @staticmethod
    def _scored(df: DataFrame, sites: list[Row]) -> DataFrame:
        """Add ``_scores``, an array of per-site scores that increase with distance from the row.

        For a point ``p`` and a site ``s``, both relative to the median of the sites, the score is
        ``|s|^2 / 2 - dot(p, s)``. This takes three multiplications and avoids great-circle trigonometry.
        """
        points = np.array(
            [to_point_tuple(site.site_lat, site.site_lon) for site in sites]
        )
        centre = np.median(points, axis=0)
        scores_sql = ", ".join(
            f"{(x * x + y * y + z * z) / 2!r}D - (_x * {x!r}D + _y * {y!r}D + _z * {z!r}D)"
            for x, y, z in (points - centre).tolist()
        )
        # Coordinates are never null here; coalesce marks them non-nullable, removing null checks from generated code.
        offsets = (
            f"coalesce(_point.{axis} - {coord!r}D, 0D) AS _{axis}"
            for axis, coord in zip(AXES, centre.tolist())
        )
        centred = df.withColumn("_point", to_point()).selectExpr("*", *offsets)
        return centred.withColumn("_scores", expr(f"array({scores_sql})"))
