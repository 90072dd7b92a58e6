"""Deduplication and upsert jobs that replace stored incident reports with their corrected versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, year

from beatledger.functions.dates import parse_report_time
from beatledger.operators.extracts import LINE_KEY, file_headers, parse_incident_lines
from beatledger.operators.joins import broadcast_or_salted_join, lookup_join
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import CURRENT_PERIOD, INCIDENT_COLUMNS
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents, read_table
from beatledger.sources.versions import VersionedTables

_VALUE_COLUMNS = [name for name in INCIDENT_COLUMNS if name != "dr_no"]


def incident_master_table(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate all periods into a table with one row per report, partitioned by year.

    The current period takes precedence, then the latest report time. The remaining columns break ties
    deterministically. ``versions`` is the report's row count before deduplication. Rows with a null
    ``dr_no`` are written to ``unnumbered``; both outputs are overwritten.
    """
    folder = output_path(spark, output_dir, "incident_master_table")
    incidents = read_incidents(spark, data, with_source=True)
    detail_columns = [name for name in _VALUE_COLUMNS if name != "date_rptd"]
    is_current = (col("source_table") == CURRENT_PERIOD).alias("is_current")
    version = struct(
        is_current,
        parse_report_time().alias("reported_at"),
        *detail_columns,
        "source_table",
    )
    deduplicated = (
        incidents.filter("dr_no IS NOT NULL")
        .select("dr_no", version.alias("version"))
        .groupBy("dr_no")
        .agg(F.max("version").alias("version"), count("*").alias("versions"))
        .select("dr_no", "versions", "version.*")
        .select("dr_no", "source_table", "reported_at", "versions", *detail_columns)
        .withColumn("report_year", year("reported_at"))
        .hint("rebalance", "report_year")
    )
    reports, _ = run_concurrently(
        spark,
        lambda: write_table(
            deduplicated, f"{folder}/reports", partition_by=["report_year"]
        ),
        lambda: write_table(incidents.filter("dr_no IS NULL"), f"{folder}/unnumbered"),
    )
    return reports.drop("report_year")


def extract_upsert(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected reports from the refresh files into the stored current-period table.

    The table is initialized from the current period. A report's last line in the last file replaces all
    its rows; ``origin`` records whether a row was ``kept``, ``replaced`` or ``inserted``. Upserted rows
    retain their source file and line, so replaying old files is idempotent. Malformed lines and records
    with a null ``dr_no`` are written to ``quarantine``, which is committed atomically with the table.
    """
    tables = VersionedTables(spark, output_path(spark, output_dir, "extract_upsert"))
    target = tables.latest("incidents")
    if target is None:
        target = read_table(spark, data, CURRENT_PERIOD).selectExpr(
            *INCIDENT_COLUMNS,
            "'kept' AS origin",
            "string(NULL) AS file_name",
            "bigint(NULL) AS line_no",
        )
    lines = read_table(spark, data, "extract_lines")
    parsed = parse_incident_lines(lines, file_headers(lines))
    parsed = materialize(
        parsed.withColumn("line_text", expr("if(dr_no IS NULL, line_text, NULL)"))
    )
    rejected = parsed.filter("dr_no IS NULL").selectExpr(
        *LINE_KEY, "line_text", "if(malformed, 'malformed', 'missing_dr_no') AS reason"
    )
    merged = _upsert(target, parsed.filter("dr_no IS NOT NULL"))
    with tables.step("merge") as write:
        written, _ = run_concurrently(
            spark,
            lambda: write("incidents", merged),
            lambda: write("quarantine", rejected),
        )
    return written.drop(*LINE_KEY)


def _upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    line = struct(*LINE_KEY, *_VALUE_COLUMNS).alias("line")
    candidates = source.select("dr_no", line).union(
        target.filter("origin != 'kept'").select("dr_no", line)
    )
    latest = materialize(
        candidates.groupBy("dr_no")
        .agg(F.max("line").alias("line"))
        .select("dr_no", "line.*")
    )
    upsert_keys = latest.select("dr_no")

    original_keys = target.filter("origin != 'inserted'").select("dr_no")
    matched_keys = broadcast_or_salted_join(
        original_keys, upsert_keys, ["dr_no"], "left_semi"
    ).distinct()
    upserts = lookup_join(
        latest, matched_keys.withColumn("origin", lit("replaced")), ["dr_no"]
    )
    unchanged = broadcast_or_salted_join(
        target.filter("origin = 'kept'"), upsert_keys, ["dr_no"], "left_anti"
    )
    return unchanged.unionByName(upserts.fillna({"origin": "inserted"}))
