"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from beatledger.functions.dates import report_year
from beatledger.functions.geo import has_valid_coordinates
from beatledger.plans.inputs import read_located_incidents
from beatledger.sources.folders import output_path
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents

# HyperLogLog with 2 ** 14 buckets: at most 16 KB and a standard error of 0.8 percent.
_LOG_BUCKETS = 14

# Tracking this many addresses per potential heavy hitter keeps the error below a quarter of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 12

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def approx_distinct_counts(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct reports and addresses per area and year, per area, and for the whole city.

    One pair of sketches is stored for each area and year. All estimates are rolled up from these, since
    sketches are mergeable whereas distinct counts are not additive.
    """
    address_hash = when(has_valid_coordinates(), xxhash64("lat", "lon"))
    by_area_year = read_incidents(spark, data).groupBy(
        "area_name", report_year().alias("report_year")
    )
    sketches = by_area_year.agg(
        hll_sketch_agg("dr_no", _LOG_BUCKETS).alias("reports"),
        hll_sketch_agg(address_hash, _LOG_BUCKETS).alias("addresses"),
    )
    return estimate_distinct_counts(
        write_table(sketches, output_path(spark, output_dir, "distinct_count_sketches"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from stored sketches at the ``area_year``, ``area`` and ``all`` grains."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("reports", "addresses")
    ]

    def estimate_at_grain(grain: str, *keys: str) -> DataFrame:
        return (
            sketches.groupBy(*keys)
            .agg(*estimates)
            .select(lit(grain).alias("grain"), "*")
        )

    rollups = estimate_at_grain("area", "area_name").unionByName(
        estimate_at_grain("all"), allowMissingColumns=True
    )
    return estimate_at_grain("area_year", "area_name", "report_year").unionByName(
        rollups, allowMissingColumns=True
    )


def approx_repeat_locations(
    spark: SparkSession, data: DataLocation, *, one_in: int = 1_000
) -> DataFrame:
    """Find, in one pass, the addresses that account for at least ``1 / one_in`` of the rows with valid coordinates.

    All such heavy hitters are returned, and no address with less than half that share. Counts come from a
    frequent-items sketch and may be off by a quarter of the threshold; ``located_rows`` is exact.
    """
    max_items_tracked = _COUNTERS_PER_HEAVY_HITTER * one_in
    # Adding zero normalizes -0.0 to 0.0, so the same location always gets the same string key.
    addresses = read_located_incidents(spark, data).selectExpr(
        "concat(lat + 0D, ' ', lon + 0D) AS address",
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
    )
    summary = (
        addresses.groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS sketch"),
            count("*").alias("count"),
        )
        # Group by a constant key so that empty partitions do not combine zero sketches, which raises an error.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("count").alias("located_rows"),
        )
    )
    return (
        summary.selectExpr(
            "located_rows", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(col("count") * one_in >= 0.75 * col("located_rows"))
        .selectExpr(
            "double(substring_index(item, ' ', 1)) AS lat",
            "double(substring_index(item, ' ', -1)) AS lon",
            "count AS incidents",
            "located_rows",
        )
    )
