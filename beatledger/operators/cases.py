"""Transformations for cases, case status updates and closure rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    rank,
    struct,
    try_divide,
    when,
)

from beatledger.functions.cases import (
    OPEN_STATUSES,
    is_applicable_update,
    is_solved,
    is_withdrawal,
)
from beatledger.functions.dates import filter_and_parse_dates, report_year

YEAR_AND_AREA = ["report_year", "area_name"]

# Fields retained from an update. Structs of these fields sort in the order in which updates are applied.
UPDATE_FIELDS = ["changed_at", "update_id", "withdrawn", "status"]


def applicable_updates(updates: DataFrame) -> DataFrame:
    """Select ``dr_no`` and :data:`UPDATE_FIELDS` from valid updates. Withdrawals have a null status."""
    return updates.filter(is_applicable_update()).select(
        "dr_no",
        "changed_at",
        "update_id",
        is_withdrawal().alias("withdrawn"),
        when(~is_withdrawal(), col("status")).alias("status"),
    )


def latest_updates(updates: DataFrame, keys: Sequence[str] = ("dr_no",)) -> DataFrame:
    """Return the latest :func:`applicable_updates` row per key, ordered by ``changed_at``, then ``update_id``."""
    fields = [name for name in UPDATE_FIELDS if name not in keys]
    return (
        updates.groupBy(*keys)
        .agg(F.max(struct(*fields)).alias("latest"))
        .select(*keys, "latest.*")
    )


def first_reports(incidents: DataFrame) -> DataFrame:
    """Deduplicate incidents to one row per case, i.e. per ``dr_no`` with a valid date.

    ``reported_at`` and ``area_name`` come from the earliest row. ``reported_open`` is true if none of
    the case's rows with a valid date is solved.
    """
    cases = filter_and_parse_dates(incidents.filter("dr_no IS NOT NULL")).groupBy(
        "dr_no"
    )
    first_report = F.min(struct("reported_at", "area_name")).alias("first")
    return cases.agg(
        first_report, bool_and(~is_solved()).alias("reported_open")
    ).select("dr_no", "first.*", "reported_open")


def closure_counts(
    incidents: DataFrame,
    keys: Sequence[str] = (),
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Count ``cases`` and ``solved`` by ``report_year``, ``area_name`` and ``keys``, keeping null groups."""
    return incidents.groupBy(
        *keys, report_year().alias("report_year"), "area_name"
    ).agg(
        count("*").alias("cases"),
        count_if(is_solved(open_statuses=open_statuses)).alias("solved"),
    )


def sum_closure_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum rows with the :func:`closure_counts` schema; negative counts act as retractions."""
    return counts.groupBy(*keys, *YEAR_AND_AREA).agg(
        F.sum("cases").alias("cases"), F.sum("solved").alias("solved")
    )


def rank_areas(counts: DataFrame) -> DataFrame:
    """Add ``solved_rate`` and ``rate_rank`` within the year, where ties share a rank and leave gaps."""
    rates = counts.withColumn("solved_rate", try_divide("solved", "cases"))
    rank_window = Window.partitionBy("report_year").orderBy(desc("solved_rate"))
    return rates.withColumn("rate_rank", rank().over(rank_window))
