"""Annual income per person: a ZIP code's median household income divided by its average household size.

ZIP codes are joined as exact strings, so leading zeros and whitespace matter and duplicate keys fan out.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide

from beatledger.functions.numbers import parse_dollar_amount, is_finite
from beatledger.operators.joins import salted_join
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.sinks import Report
from beatledger.sources.tables import DataLocation, read_csv_table, read_table


def has_household_size() -> Column:
    """Return a predicate matching census rows with a non-null, non-zero household size."""
    return col("average_household_size") != 0


def join_by_zip_code(census: DataFrame, income: DataFrame) -> DataFrame:
    """Join ``average_household_size`` to ``median_income`` (null if unparseable) on ZIP code, many-to-many."""
    household_sizes = census.filter("zip_code IS NOT NULL").select(
        "zip_code", "average_household_size"
    )
    median_incomes = income.filter("zip_code IS NOT NULL").select(
        "zip_code", parse_dollar_amount().alias("median_income")
    )
    return salted_join(household_sizes, median_incomes, ["zip_code"], many_to_many=True)


def compute_income_per_person(census: DataFrame, income: DataFrame) -> DataFrame:
    """Return ``zip`` and ``income_per_person`` for each joined row with a non-zero household size."""
    return join_by_zip_code(census.filter(has_household_size()), income).select(
        col("zip_code").alias("zip"),
        try_divide("median_income", "average_household_size").alias(
            "income_per_person"
        ),
    )


def income_per_person(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    replace: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Estimate income per person for each ZIP code from Parquet tables, and write the CSV report."""
    report = Report(
        spark, "income_per_person", output_dir, run_id, replace, single_file
    )
    census = read_table(spark, data, "zip_census")
    income = read_table(spark, data, "zip_income")
    return report.write_csv(compute_income_per_person(census, income))


def income_per_person_csv(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    replace: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Estimate income per person directly from CSV files, and write the CSV report."""
    report = Report(
        spark, "income_per_person_csv", output_dir, run_id, replace, single_file
    )
    census = read_csv_table(
        spark, data, "zip_census", ["zip_code", "average_household_size"]
    )
    income = read_csv_table(
        spark, data, "zip_income", ["zip_code", "estimated_median_income"]
    )
    # Treat NaN and Infinity in CSV input as invalid. Materialize both sides because the join scans them twice.
    materialize_tasks = (
        partial(materialize, df)
        for df in (census.filter(is_finite("average_household_size")), income)
    )
    return report.write_csv(
        compute_income_per_person(*run_concurrently(spark, *materialize_tasks))
    )


def income_per_person_sorted(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    run_id: str | None = None,
    *,
    replace: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Estimate income per person, and write the text report sorted lexicographically by ZIP code."""
    report = Report(
        spark, "income_per_person_sorted", output_dir, run_id, replace, single_file
    )
    census = read_table(spark, data, "zip_census")
    income = read_table(spark, data, "zip_income")
    return report.write_text(compute_income_per_person(census, income), ["zip"])


def zip_join_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Audit which ZIP codes the income report drops, duplicates or leaves with a null value, and why.

    ``report_rows`` is the number of rows the ZIP code produces in that report. It is derived from counts,
    so the audit stays cheap even when the report's join would cause a row explosion.
    """
    census = read_table(spark, data, "zip_census").select(
        "zip_code", lit(True).alias("in_census"), has_household_size().alias("usable")
    )
    income = read_table(spark, data, "zip_income").select(
        "zip_code", lit(False), parse_dollar_amount().isNotNull()
    )
    zip_counts = (
        census.union(income)
        .groupBy("zip_code")
        .agg(
            expr("count_if(in_census) AS census_rows"),
            expr("count_if(NOT in_census) AS income_rows"),
            expr("count_if(in_census AND usable) AS sizes"),
            expr("count_if(NOT in_census AND usable) AS incomes"),
        )
    )
    finding_expr = """
        CASE WHEN zip_code IS NULL THEN 'null_zip'
             WHEN census_rows = 0 THEN 'no_census_row'
             WHEN income_rows = 0 THEN 'no_income_row'
             WHEN census_rows > 1 OR income_rows > 1 THEN 'repeated'
             WHEN sizes = 0 THEN 'no_household_size'
             WHEN incomes = 0 THEN 'unreadable_income'
             ELSE 'ok'
        END AS finding
    """
    report_rows_expr = "if(zip_code IS NULL, 0, sizes * income_rows) AS report_rows"
    return zip_counts.selectExpr(
        "zip_code", "census_rows", "income_rows", finding_expr, report_rows_expr
    )
