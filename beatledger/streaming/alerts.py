"""Streaming pattern detection: quick case closures and bursts of reports at one address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
)

from beatledger.functions.cases import is_applicable_update, is_closing_update
from beatledger.functions.dates import (
    filter_and_parse_dates,
    days_interval,
    whole_seconds_between,
)
from beatledger.functions.geo import has_valid_coordinates
from beatledger.operators.episodes import (
    ADDRESS,
    EPISODE,
    find_non_singleton_episodes,
    recompute_affected_episodes,
    time_block,
)
from beatledger.operators.joins import lookup_join
from beatledger.scratch import materialize
from beatledger.sources.schemas import CURRENT_PERIOD
from beatledger.sources.tables import DataLocation
from beatledger.sources.versions import (
    BUCKET_COLUMN,
    TableWriter,
    assign_buckets,
    bucket_pruning_filter,
)
from beatledger.streaming.runner import Pace, StreamJob, deduplicate_stream


def stream_quick_closures(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    within_days: int = 30,
    salts: int = 4,
) -> DataFrame:
    """Join the report and update streams, and append cases closed within ``within_days`` to ``closures``.

    Either side may arrive first, with any delay. The join key combines the report number and a time period,
    so a skewed report number is spread across many keys and is compared only with updates close in time.
    Within a period, reports are salted across ``salts`` keys and updates are replicated to each. Do not
    change ``salts`` when resuming.
    """
    job = StreamJob(spark, "stream_quick_closures", data, output_dir, pace)

    def to_period(time_col: str) -> Column:
        return floor(unix_date(to_date(time_col)) / within_days)

    reports = filter_and_parse_dates(
        job.read(CURRENT_PERIOD).filter("dr_no IS NOT NULL")
    ).select("dr_no", "reported_at")
    reports = deduplicate_stream(reports, reports.columns).withColumn(
        "period", to_period("reported_at")
    )
    updates = job.read("case_updates").filter(
        is_applicable_update() & is_closing_update()
    )
    updates = deduplicate_stream(
        updates.select("update_id", "dr_no", "changed_at"), ["update_id"]
    )
    updates = updates.withColumn(
        "period",
        explode(sequence(to_period("changed_at") - 1, to_period("changed_at"))),
    )
    reports = reports.withColumn("salt", pmod(F.hash("reported_at"), salts))
    updates = updates.withColumn("salt", explode(lit(list(range(salts)))))
    seconds_to_close = whole_seconds_between("reported_at", "changed_at")
    closures = (
        reports.join(updates, ["dr_no", "period", "salt"])
        .filter(
            col("changed_at").between(
                col("reported_at"), col("reported_at") + days_interval(within_days)
            )
        )
        .select(
            "update_id",
            "reported_at",
            "dr_no",
            seconds_to_close.alias("seconds_to_close"),
        )
    )
    job.run(job.appending(closures, "closures"))
    return job.appended(closures, "closures")


def stream_location_episodes(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    gap_days: int = 7,
) -> DataFrame:
    """Detect bursts of two or more reports at one address, with no gap longer than ``gap_days``.

    A late report can extend an episode or merge two, so each batch recomputes only the stored ``episodes``
    adjacent to its reports. Spark's session windows would require a watermark and would send all rows for
    a skewed address to one task. Do not change ``gap_days`` when resuming.
    """
    job = StreamJob(spark, "stream_location_episodes", data, output_dir, pace)
    valid_reports = filter_and_parse_dates(
        job.read(CURRENT_PERIOD).filter(
            col("dr_no").isNotNull() & has_valid_coordinates()
        )
    )

    def upsert_episodes(batch_df: DataFrame, write: TableWriter) -> None:
        previous_reports = job.tables.appended("reports")
        reports = materialize(batch_df)
        write("reports", assign_buckets(reports, ADDRESS))
        if previous_reports is None:
            changes = find_non_singleton_episodes(reports, gap_days)
        else:
            bucket_filter = bucket_pruning_filter(reports, ADDRESS)
            addresses = reports.select(*ADDRESS).distinct()
            stored_episodes = job.tables.merged(
                "episodes",
                EPISODE,
                lambda df: lookup_join(
                    df.filter(bucket_filter), addresses, ADDRESS, "left_semi"
                ),
            )
            changes = recompute_affected_episodes(
                reports,
                previous_reports.filter(bucket_filter).drop(BUCKET_COLUMN),
                stored_episodes,
                gap_days,
            )
        write("episodes", assign_buckets(changes, ADDRESS))

    reports = valid_reports.select(
        "dr_no",
        *ADDRESS,
        "reported_at",
        time_block("reported_at", gap_days).alias("block"),
    )
    job.run(
        job.stepping(
            reports, upsert_episodes, compact={"reports": (), "episodes": EPISODE}
        )
    )
    schema = "lat double, lon double, first_at timestamp_ntz, last_at timestamp_ntz, incidents bigint"
    return (
        job.or_empty(job.tables.merged("episodes", EPISODE), schema)
        .filter("incidents >= 2")
        .drop(BUCKET_COLUMN)
    )
