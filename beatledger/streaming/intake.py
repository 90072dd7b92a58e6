"""Exactly-once ingestion of incoming files and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from beatledger.functions.cases import is_applicable_update
from beatledger.functions.dates import SECONDS_PER_DAY, whole_seconds_between
from beatledger.functions.geo import has_valid_coordinates
from beatledger.operators.extracts import file_headers, load_incident_lines
from beatledger.operators.joins import lookup_join
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.tables import DataLocation
from beatledger.sources.versions import TableWriter
from beatledger.streaming.runner import Pace, StreamJob, deduplicate_stream

# Up to this many new file names are pushed down as an IN filter, so Parquet statistics can skip other files.
_MAX_NAMES_IN_FILTER = 1_000


def stream_extract_ingest(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
) -> DataFrame:
    """Ingest extracts as they arrive, and return per-file load statistics computed from the written tables.

    Each batch appends to ``records``, ``quarantine`` and ``files`` in one transaction. An extract must be
    delivered in full, but a large one may span many Parquet files and several batches. Its header is therefore
    looked up once among all available lines and then stored in ``files``.
    """
    job = StreamJob(spark, "stream_extract_ingest", data, output_dir, pace)

    def ingest_batch(lines: DataFrame, write: TableWriter) -> None:
        batch_files = materialize(lines.select("file_name").distinct())
        known_files = job.tables.appended("files")
        new_files = (
            batch_files
            if known_files is None
            else batch_files.join(known_files, "file_name", "left_anti")
        )
        new_file_names = [
            row.file_name for row in new_files.take(_MAX_NAMES_IN_FILTER + 1)
        ]
        available_lines = job.arrived("extract_lines") if new_file_names else lines
        if len(new_file_names) <= _MAX_NAMES_IN_FILTER:
            available_lines = available_lines.filter(
                col("file_name").isin(new_file_names)
            )
        else:
            available_lines = lookup_join(
                available_lines, new_files, ["file_name"], "left_semi"
            )
        headers = write("files", file_headers(available_lines))
        if known_files is not None:
            headers = headers.unionByName(
                known_files.join(batch_files, "file_name", "left_semi")
            )
        records, malformed = load_incident_lines(lines, headers)
        run_concurrently(
            spark,
            lambda: write("records", records),
            lambda: write("quarantine", malformed),
        )

    job.run(job.stepping(job.read("extract_lines"), ingest_batch))

    def read_output(table: str, schema: str = "file_name string") -> DataFrame:
        return job.or_empty(job.tables.appended(table), schema)

    loaded = read_output(
        "records", "file_name string, dr_no bigint, lat double, lon double"
    ).groupBy("file_name")
    loaded = loaded.agg(
        count("*").alias("loaded_rows"),
        count_distinct("dr_no").alias("reports"),
        count_if(has_valid_coordinates()).alias("located_rows"),
    )
    quarantined = (
        read_output("quarantine")
        .groupBy("file_name")
        .agg(count("*").alias("quarantined_rows"))
    )
    files = read_output("files").select("file_name").distinct()
    file_stats = (
        files.join(loaded, "file_name", "left")
        .join(quarantined, "file_name", "left")
        .fillna(0)
    )
    return file_stats.select(
        "file_name", "loaded_rows", "quarantined_rows", "reports", "located_rows"
    )


def stream_update_intake(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    pace: Pace | None = None,
    late_days: int = 7,
) -> DataFrame:
    """Deduplicate the at-least-once update feed and write its messages partitioned by route.

    A message is ``invalid`` if it lacks a report number or timestamp, ``late`` if it was published more than
    ``late_days`` after it took effect, and otherwise ``on_time``.
    """
    job = StreamJob(spark, "stream_update_intake", data, output_dir, pace)
    route = (
        when(~is_applicable_update(), "invalid")
        .when(col("delay_seconds") > late_days * SECONDS_PER_DAY, "late")
        .otherwise("on_time")
    )
    messages = (
        deduplicate_stream(job.read("case_updates"), ["update_id"])
        .withColumn(
            "delay_seconds", whole_seconds_between("changed_at", "published_at")
        )
        .withColumn("route", route)
    )
    job.run(job.appending(messages, "messages", partition_by=["route"]))
    return job.appended(messages, "messages").select(
        "update_id", "dr_no", "delay_seconds", "route"
    )
