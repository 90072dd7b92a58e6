"""Jobs that apply the change feed of status updates and withdrawals.

Updates are applied in order of ``changed_at``, then ``update_id``, so out-of-order and duplicate
messages do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from beatledger.functions.cases import is_applicable_update
from beatledger.operators.cases import applicable_updates, latest_updates
from beatledger.operators.joins import broadcast_or_salted_join, is_hot_key, lookup_join
from beatledger.operators.ordering import carry_forward
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents, read_table
from beatledger.sources.versions import VersionedTables


def case_status_merge(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into the incidents, drop withdrawn reports, and store the result.

    Each report's latest update is also stored, so a later run needs only the new updates and can
    still undo a withdrawal. Updates with a missing report number or timestamp, or for an unknown report,
    are written to ``set_aside``. All three tables are committed atomically.
    """
    tables = VersionedTables(spark, output_path(spark, output_dir, "case_status_merge"))
    incidents = read_incidents(spark, data)
    feed = read_table(spark, data, "case_updates")
    updates = applicable_updates(feed)
    previous = tables.latest("decisions")
    with tables.step("merge") as write:
        effective_updates = write(
            "decisions",
            latest_updates(
                updates if previous is None else updates.unionByName(previous)
            ),
        )
        merged, _ = run_concurrently(
            spark,
            lambda: write("incidents", apply_decisions(incidents, effective_updates)),
            lambda: write(
                "set_aside", find_rejected_updates(feed, incidents, effective_updates)
            ),
        )
    return merged.select("dr_no", "date_rptd", "area_name", "status", "update_id")


def apply_decisions(incidents: DataFrame, effective_updates: DataFrame) -> DataFrame:
    """Apply each report's latest update, adding its ``update_id`` and dropping withdrawn reports."""
    changes = effective_updates.selectExpr(
        "dr_no", "update_id", "withdrawn", "status AS new_status"
    )
    return (
        broadcast_or_salted_join(incidents, changes, ["dr_no"], "left")
        .filter("withdrawn IS NOT TRUE")
        .withColumn("status", expr("if(withdrawn IS NULL, status, new_status)"))
        .select(*incidents.columns, "update_id")
    )


def find_rejected_updates(
    feed: DataFrame, incidents: DataFrame, effective_updates: DataFrame
) -> DataFrame:
    """Return updates that lack a report number or timestamp, or match no report, with a rejection ``reason``."""
    matched_keys = broadcast_or_salted_join(
        incidents.select("dr_no"),
        effective_updates.select("dr_no"),
        ["dr_no"],
        "left_semi",
    ).distinct()
    unmatched = lookup_join(
        feed.filter(is_applicable_update()), matched_keys, ["dr_no"], "left_anti"
    )
    incomplete = feed.filter(~is_applicable_update()).withColumn(
        "reason", lit("incomplete")
    )
    return incomplete.unionByName(unmatched.withColumn("reason", lit("unknown_report")))


def case_status_history(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Build and store each case's status history (SCD Type 2) from the update feed.

    ``valid_to`` is exclusive, and null for the current period. Updates that leave the state
    unchanged do not start a new period.
    """
    updates = applicable_updates(read_table(spark, data, "case_updates"))
    is_hot = is_hot_key(updates, "dr_no")
    state = struct("withdrawn", "status")
    deduplicated = latest_updates(updates, ["dr_no", "changed_at"])
    with_previous = carry_forward(
        deduplicated, "dr_no", "changed_at", {"previous": state}, hot=is_hot
    )
    transitions = with_previous.filter(~state.eqNullSafe(col("previous"))).drop(
        "previous", "update_id"
    )
    periods = carry_forward(
        transitions,
        "dr_no",
        "changed_at",
        {"valid_to": col("changed_at")},
        hot=is_hot,
        backwards=True,
    )
    history = periods.selectExpr(
        "dr_no", "changed_at AS valid_from", "valid_to", "withdrawn", "status"
    )
    return write_table(history, output_path(spark, output_dir, "case_status_history"))
