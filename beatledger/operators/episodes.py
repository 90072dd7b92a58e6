"""Sessionize reports into episodes: runs of reports at one address, split on an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lag,
    lit,
    sequence,
    to_date,
    unix_date,
    when,
)

from beatledger.functions.dates import days_interval
from beatledger.operators.joins import broadcast_or_salted_join, lookup_join
from beatledger.scratch import materialize

ADDRESS = ["lat", "lon"]

# The columns that identify an episode.
EPISODE = [*ADDRESS, "first_at"]

_ADDRESS_BLOCK = [*ADDRESS, "block"]


def time_block(time_col: str, gap_days: int) -> Column:
    """Return the index of the ``gap_days``-long time block that contains the timestamp."""
    return floor(unix_date(to_date(time_col)) / gap_days)


def find_episodes(reports: DataFrame, gap_days: int) -> DataFrame:
    """Return ``first_at``, ``last_at`` and the distinct ``incidents`` count of each episode at each address.

    ``reports`` has ``dr_no``, ``lat``, ``lon`` and ``reported_at`` and is read twice. An episode ends at a
    gap longer than ``gap_days``. Such a gap cannot occur within one time block, so the window runs over
    an address's blocks, whose count is bounded by the date range, rather than over its reports.
    """
    bucketed = reports.withColumn("block", time_block("reported_at", gap_days))
    spans = bucketed.groupBy(*ADDRESS, "block").agg(
        F.min("reported_at").alias("first"), F.max("reported_at").alias("last")
    )
    address_window = Window.partitionBy(*ADDRESS).orderBy("block")
    within_gap = col("first") <= lag("last").over(address_window) + days_interval(
        gap_days
    )
    starts = spans.withColumn("start", when(within_gap, None).otherwise(col("first")))
    episode_lookup = starts.select(
        *ADDRESS, "block", F.max("start").over(address_window).alias("first_at")
    )
    return (
        lookup_join(bucketed, episode_lookup, _ADDRESS_BLOCK, "inner")
        .groupBy(*ADDRESS, "first_at")
        .agg(
            F.max("reported_at").alias("last_at"),
            count_distinct("dr_no").alias("incidents"),
        )
    )


def find_non_singleton_episodes(reports: DataFrame, gap_days: int) -> DataFrame:
    """Run :func:`find_episodes` and drop episodes with only one incident at one timestamp."""
    return find_episodes(reports, gap_days).filter(
        "incidents > 1 OR last_at > first_at"
    )


def recompute_affected_episodes(
    new_reports: DataFrame, history: DataFrame, episodes: DataFrame, gap_days: int
) -> DataFrame:
    """Incrementally recompute :func:`find_non_singleton_episodes` for the episodes affected by ``new_reports``.

    ``history`` holds the earlier reports and ``episodes`` their episodes. New and earlier reports must have their
    :func:`time_block` in ``block``. A report can only join episodes that overlap its own or an adjacent block, so
    only those are recomputed. An episode that no longer starts at its ``first_at`` is returned as a tombstone with
    0 incidents, and tombstones in ``episodes`` are ignored.
    """

    def explode_blocks(df: DataFrame, start: Column, end: Column) -> DataFrame:
        return df.withColumn("block", explode(sequence(start, end)))

    def explode_episodes(df: DataFrame) -> DataFrame:
        return explode_blocks(
            df, time_block("first_at", gap_days), time_block("last_at", gap_days)
        )

    adjacent = explode_blocks(
        new_reports.select(_ADDRESS_BLOCK).distinct(),
        col("block") - 1,
        col("block") + 1,
    )
    affected = explode_episodes(episodes.filter("incidents > 0")).join(
        adjacent, _ADDRESS_BLOCK, "left_semi"
    )
    affected = materialize(affected.select(*EPISODE, "last_at").distinct())
    scan_blocks = materialize(
        adjacent.union(explode_episodes(affected).select(_ADDRESS_BLOCK)).distinct()
    )
    # The range filter lets Parquet min/max statistics skip files outside these blocks.
    start, end = scan_blocks.agg(F.min("block"), F.max("block")).first()
    pruned_history = broadcast_or_salted_join(
        history.filter(col("block").between(start, end)),
        scan_blocks,
        _ADDRESS_BLOCK,
        "left_semi",
    )
    recomputed = find_non_singleton_episodes(
        new_reports.unionByName(materialize(pruned_history)), gap_days
    )
    # Episodes only grow, so taking the max lets an episode that still exists override its tombstone.
    changes = recomputed.unionByName(affected.withColumn("incidents", lit(0))).groupBy(
        EPISODE
    )
    return changes.agg(
        F.max("last_at").alias("last_at"), F.max("incidents").alias("incidents")
    )
