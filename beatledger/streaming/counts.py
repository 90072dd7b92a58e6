"""Running counts of incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date

from beatledger.functions.ages import STANDARD_BANDS, AgeBands
from beatledger.functions.dates import filter_and_parse_dates, report_year
from beatledger.operators.codebook import WEAPON_KEYWORDS
from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.plans.inputs import read_codes
from beatledger.plans.victims.age_bands import (
    AGGRAVATED_ASSAULT,
    select_victims_by_offence,
)
from beatledger.scratch import materialize
from beatledger.sources.schemas import CURRENT_PERIOD
from beatledger.sources.tables import DataLocation
from beatledger.sources.versions import TableWriter
from beatledger.streaming.runner import Pace, StreamJob

# Spark aligns windows to the Unix epoch (1 January 1970), which was a Thursday.
_OFFSET_TO_MONDAY = "4 days"


def stream_age_band_counts(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: AgeBands = STANDARD_BANDS,
) -> DataFrame:
    """Maintain victim counts by year and age group, writing the ``counts`` table after each batch."""
    job = StreamJob(spark, "stream_age_band_counts", data, output_dir, pace)
    victims = select_victims_by_offence(job.read_incidents(), phrase, bands)
    counts = victims.groupBy(report_year().alias("report_year"), "age_group").agg(
        count("*").alias("victims")
    )
    job.run(
        job.stepping(
            counts, lambda batch_df, write: write("counts", batch_df), mode="complete"
        )
    )
    return job.or_empty(job.tables.latest("counts"), counts.schema.toDDL())


def stream_area_windows(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    weeks: int = 4,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Count incidents per area in multi-week sliding windows over report time, starting every Monday.

    Each batch upserts the affected ``windows``, so late rows update their historical windows. Rows
    without a valid date are appended to ``undated``.
    """
    job = StreamJob(spark, "stream_area_windows", data, output_dir, pace)
    incidents = job.read(CURRENT_PERIOD)
    window = F.window("reported_at", f"{7 * weeks} days", "7 days", _OFFSET_TO_MONDAY)
    weapon_codes = read_codes(spark, data, keywords)
    keys = ["window_start", "area_name"]

    def upsert_window_counts(batch_df: DataFrame, write: TableWriter) -> None:
        counts = materialize(
            weapon_codes.flag(batch_df, "armed")
            .groupBy(window, "area_name")
            .agg(
                count("*").alias("incidents"),
                count_if("armed").alias("weapon_incidents"),
            )
            .select(
                to_date("window.start").alias("window_start"),
                "area_name",
                "incidents",
                "weapon_incidents",
            )
        )
        window_starts = counts.select("window_start").distinct()
        previous_counts = job.tables.merged(
            "windows",
            keys,
            lambda df: broadcast_or_salted_join(
                df, window_starts, keys[:1], "left_semi"
            ),
        )
        if previous_counts is not None:
            counts = (
                counts.unionByName(previous_counts)
                .groupBy(*keys)
                .sum()
                .toDF(*counts.columns)
            )
        write("windows", counts)

    job.run(
        job.stepping(
            filter_and_parse_dates(incidents),
            upsert_window_counts,
            compact={"windows": keys},
        ),
        job.appending(incidents.filter(report_year().isNull()), "undated"),
    )
    schema = (
        "window_start date, area_name string, incidents bigint, weapon_incidents bigint"
    )
    return job.or_empty(job.tables.merged("windows", keys), schema)
