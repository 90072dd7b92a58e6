"""Near-repeat and crime series detection for incidents that are close in space and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from beatledger.functions import evaluate_once
from beatledger.functions.codes import token_set
from beatledger.functions.dates import (
    SECONDS_PER_DAY,
    filter_and_parse_dates,
    epoch_seconds,
)
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.operators.components import connected_components
from beatledger.operators.forerunners import count_preceding_events
from beatledger.operators.joins import ensure_min_partitions, lookup_join
from beatledger.operators.linkage import spanning_links
from beatledger.plans.inputs import (
    read_located_incidents,
    read_located_weapon_incidents,
)
from beatledger.sources.tables import DataLocation


def _build_events(located_incidents: DataFrame) -> DataFrame:
    valid_incidents = filter_and_parse_dates(
        located_incidents.filter("dr_no IS NOT NULL")
    )
    return valid_incidents.withColumns({"id": col("dr_no"), "time": epoch_seconds()})


def near_repeat_incidents(
    spark: SparkSession,
    data: DataLocation,
    *,
    radius_km: float = 0.2,
    window_days: int = 14,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """For each weapon-related report, count the others within ``radius_km`` in the preceding ``window_days``."""
    events = _build_events(read_located_weapon_incidents(spark, data, keywords))
    return count_preceding_events(
        events, radius_km, window_days * SECONDS_PER_DAY
    ).withColumnRenamed("id", "dr_no")


def crime_series(
    spark: SparkSession,
    data: DataLocation,
    *,
    radius_km: float = 0.3,
    window_days: int = 14,
) -> DataFrame:
    """Group reports of the same offence into series by location, time and modus operandi (MO).

    Two reports are linked if they are close in space and time and share at least two MO codes. Each series
    is a connected component, identified by its smallest report number. Unlinked reports are excluded.
    """
    eligible = read_located_incidents(spark, data).filter(
        "crm_cd_desc IS NOT NULL AND mocodes IS NOT NULL"
    )
    incidents = eligible.select(
        "dr_no",
        "date_rptd",
        xxhash64("crm_cd_desc").alias("kind"),
        "mocodes",
        "lat",
        "lon",
    )
    events = _build_events(ensure_min_partitions(incidents)).select(
        "id", "kind", "lat", "lon", "time", evaluate_once(token_set()).alias("tokens")
    )
    edges = spanning_links(events, radius_km, window_days * SECONDS_PER_DAY)
    series_members = connected_components(edges).toDF("dr_no", "series_id")
    series_sizes = series_members.groupBy("series_id").agg(
        count("*").alias("series_size")
    )
    return lookup_join(series_members, series_sizes, ["series_id"], "inner").select(
        "dr_no", "series_id", "series_size"
    )
