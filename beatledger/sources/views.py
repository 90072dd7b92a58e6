"""A temporary view for querying incidents with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from beatledger.functions.dates import parse_report_time, report_year
from beatledger.sources.schemas import COLUMN_TO_HEADER
from beatledger.sources.tables import DataLocation, read_incidents


def create_crime_view(
    spark: SparkSession, data: DataLocation, *, source_headers: bool = False
) -> None:
    """Register the temporary view ``crime`` with all incident rows, plus ``reported_at`` and ``report_year``.

    With ``source_headers``, columns are named as in the published files, for compatibility with queries
    written against those files.
    """
    incidents = read_incidents(spark, data).withColumns(
        {"reported_at": parse_report_time(), "report_year": report_year()}
    )
    if source_headers:
        incidents = incidents.withColumnsRenamed(COLUMN_TO_HEADER)
    incidents.createOrReplaceTempView("crime")
