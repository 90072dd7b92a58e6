"""Row-level validation of the data quality rules that the reports implicitly rely on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, inline, split, when

from beatledger.functions import evaluate_once
from beatledger.functions.ages import MAX_VALID_AGE
from beatledger.functions.cases import CLOSED_STATUSES, OPEN_STATUSES
from beatledger.functions.dates import report_year
from beatledger.functions.geo import has_valid_coordinates
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import INCIDENT_COLUMNS, PERIODS
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents, require_columns


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. The conditions require a ``report_year`` column."""
    wrong_period_sql = " OR ".join(
        f"source_table = '{table}' AND report_year NOT BETWEEN {start_year} AND {end_year}"
        for table, (start_year, end_year) in PERIODS.items()
    )
    return {
        "missing_id": expr("dr_no IS NULL"),
        "bad_date": expr("report_year IS NULL"),
        "wrong_period": expr(wrong_period_sql),
        "missing_area": expr("area_name IS NULL OR trim(area_name) = ''"),
        "bad_age": expr(
            f"vict_age IS NULL OR vict_age NOT BETWEEN 0 AND {MAX_VALID_AGE}"
        ),
        "unknown_status": col("status").isNull()
        | ~col("status").isin(*OPEN_STATUSES, *CLOSED_STATUSES),
        "unlocated": ~has_valid_coordinates(),
    }


def incident_validation(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Separate valid from invalid incident rows, and count the failures per table and rule.

    Every row is written to exactly one of ``clean`` and ``quarantine``; quarantined rows include their
    ``failed_rules``. The ``any`` rule counts the rows that fail at least one other rule.
    """
    output_root = output_path(spark, output_dir, "incident_validation")
    incidents = read_incidents(spark, data, with_source=True)
    require_columns(incidents, INCIDENT_COLUMNS, "The incident input")
    rules = _validation_rules()
    failures = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    checked_df = incidents.withColumn("report_year", report_year()).withColumn(
        "failures", evaluate_once(failures)
    )
    valid_df = checked_df.filter("failures = ''").select(*incidents.columns)
    invalid_df = checked_df.filter("failures != ''").select(
        *incidents.columns, split("failures", ",").alias("failed_rules")
    )
    clean_df, quarantine_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output_root}/clean"),
        lambda: write_table(invalid_df, f"{output_root}/quarantine"),
    )

    failed_rules = quarantine_df.selectExpr(
        "source_table", "array_append(failed_rules, 'any') AS failed"
    )
    outcome_counts = (
        failed_rules.union(clean_df.selectExpr("source_table", "NULL"))
        .groupBy("source_table", "failed")
        .count()
    )
    metrics_sql = ", ".join(
        f"struct('{table}' AS source_table, '{rule}' AS rule_name,"
        f" sum(count) FILTER (WHERE source_table = '{table}' AND array_contains(failed, '{rule}')) AS failed_rows,"
        f" sum(count) FILTER (WHERE source_table = '{table}') AS total_rows)"
        for table in PERIODS
        for rule in [*rules, "any"]
    )
    return (
        outcome_counts.agg(expr(f"array({metrics_sql}) AS figures"))
        .select(inline("figures"))
        .fillna(0)
    )
