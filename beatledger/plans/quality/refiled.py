"""Record linkage to detect incidents that are overcounted because they were filed under multiple report numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from beatledger.functions.ages import valid_age_or_null
from beatledger.functions.codes import token_set
from beatledger.functions.dates import filter_and_parse_dates, epoch_seconds
from beatledger.functions.geo import has_valid_coordinates
from beatledger.functions.text import normalize_name
from beatledger.operators.components import connected_components
from beatledger.operators.joins import ensure_min_partitions, lookup_join
from beatledger.operators.linkage import link_compatible_events
from beatledger.scratch import materialize_parquet
from beatledger.sources.schemas import INCIDENT_COLUMNS
from beatledger.sources.tables import DataLocation, read_incidents, read_table

# An unknown age (encoded as 0) or an empty code list is treated as compatible with any value.
_MATCH_CONDITION = """
    (least(age, other_age) = 0 OR abs(age - other_age) <= 1)
    AND (tokens = '' OR other_tokens = ''
         OR 2 * size(array_intersect(split(tokens, ' '), split(other_tokens, ' ')))
            >= size(array_union(split(tokens, ' '), split(other_tokens, ' '))))
"""


def refiled_report_audit(
    spark: SparkSession,
    data: DataLocation,
    *,
    radius_km: float = 0.1,
    within_hours: int = 24,
) -> DataFrame:
    """Find incidents with multiple report numbers across the incident tables and the desk reports.

    Two rows match if they have the same offence, are close in location and time, have ages at most a year apart and
    have code sets with a Jaccard similarity of at least 0.5. Each connected component of matches is one incident.
    Each of its report numbers is returned with the earliest report's number, the report count and the delay since then.
    """
    tables = read_incidents(spark, data), read_table(spark, data, "desk_reports")
    reports = DataFrame.union(*(table.select(*INCIDENT_COLUMNS) for table in tables))
    reports = filter_and_parse_dates(
        ensure_min_partitions(
            reports.filter(has_valid_coordinates()).dropna(
                subset=["dr_no", "crm_cd_desc"]
            )
        )
    )
    event_columns = {
        "id": col("dr_no"),
        "kind": xxhash64(normalize_name("crm_cd_desc")),
        "time": epoch_seconds(),
        "age": coalesce(valid_age_or_null(), lit(0)),
        "tokens": array_join(token_set(), " "),
    }
    events = materialize_parquet(
        reports.withColumns(event_columns).select(*event_columns, "lat", "lon")
    )
    edges = link_compatible_events(
        events,
        ["age", "tokens"],
        expr(_MATCH_CONDITION),
        radius_km,
        3_600 * within_hours,
    )
    first_times = events.groupBy("id").agg(F.min("time").alias("time"))
    members = materialize_parquet(
        connected_components(edges).toDF("id", "incident").join(first_times, "id")
    )
    incidents = members.groupBy("incident").agg(
        F.min(struct("time", "id")).alias("first"), count("*").alias("size")
    )
    return lookup_join(members, incidents, ["incident"], "inner").selectExpr(
        "id AS dr_no",
        "first.id AS first_dr_no",
        "size AS report_numbers",
        "time - first.time AS delay_seconds",
    )
