"""Ingestion of refresh files: CSV extracts of new and corrected reports, each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sort_array,
    transform,
    trim,
    when,
)

from beatledger.functions.numbers import parse_number
from beatledger.functions.records import unquote
from beatledger.operators.extracts import (
    LINE_KEY,
    data_lines,
    file_headers,
    load_incident_lines,
    split_data_lines,
)
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import INCIDENT_COLUMNS, INCIDENT_HEADER
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_table
from beatledger.sources.text_files import read_numbered_lines


def land_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pattern: str = "*.csv",
) -> DataFrame:
    """Land the raw, unparsed lines of the files in ``input_dir`` in the ``extract_lines`` table.

    ``pattern`` excludes notes and partial uploads. Each run overwrites the table, so reruns create no duplicates.
    """
    lines = read_numbered_lines(spark, input_dir, pattern)
    return write_table(lines, output_path(spark, output_dir, "extract_lines.parquet"))


def extract_load(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Load the extracts into one typed table, and quarantine malformed lines with their raw text.

    Both ``records`` and ``quarantine`` are overwritten. Returns one row per data line.
    """
    base_path = output_path(spark, output_dir, "extract_load")
    lines = read_table(spark, data, "extract_lines")
    records, malformed = load_incident_lines(lines, file_headers(lines))
    loaded, quarantined = run_concurrently(
        spark,
        lambda: write_table(records, f"{base_path}/records").withColumn(
            "malformed", lit(False)
        ),
        lambda: write_table(malformed, f"{base_path}/quarantine").withColumn(
            "malformed", lit(True)
        ),
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True).select(
        *LINE_KEY, "malformed", *INCIDENT_COLUMNS
    )


def extract_header_check(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Validate each extract's header to determine how it can be appended to the incident table.

    ``verdict`` is ``position`` for an exact match with the expected header, ``name`` if only the order differs,
    ``repair`` if the names match after trimming and lower-casing, and ``mismatch`` otherwise.
    """
    lines = read_table(spark, data, "extract_lines")
    headers = file_headers(lines)
    line_counts = data_lines(lines, headers.drop("header")).groupBy("file_name").count()

    header = coalesce("header", array())
    expected_header = lit(list(INCIDENT_HEADER))
    actual_names, expected_names = (
        transform(names, lambda name: lower(trim(name)))
        for names in (header, expected_header)
    )
    match_type = (
        when(header == expected_header, "position")
        .when(sort_array(header) == sort_array(expected_header), "name")
        .when(sort_array(actual_names) == sort_array(expected_names), "repair")
        .otherwise("mismatch")
    )
    return headers.join(line_counts, "file_name", "left").select(
        "file_name",
        match_type.alias("verdict"),
        sort_array(array_except(expected_names, actual_names)).alias("missing_columns"),
        sort_array(array_except(actual_names, expected_names)).alias("extra_columns"),
        coalesce("count", lit(0)).alias("data_lines"),
    )


def extract_column_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer the column types of each extract from all of its well-formed lines.

    A column gets the narrowest of ``int``, ``bigint``, ``double`` and ``string`` that fits all its
    values. Unlike Spark's schema inference, this takes one pass for any number of files with different schemas.
    """
    lines = read_table(spark, data, "extract_lines")
    headers = file_headers(lines)
    fields = split_data_lines(lines, headers).select(
        "file_name", posexplode_outer("fields").alias("index", "field")
    )
    values = fields.filter(~col("field").isin("", '""')).withColumn(
        "value", unquote(col("field"))
    )

    type_checks = {
        "int": col("whole").between(-(2**31), 2**31 - 1),
        "bigint": col("whole").isNotNull(),
        "double": parse_number("value", "double").isNotNull(),
        "string": lit(True),
    }
    narrowest_type_index = coalesce(
        *(when(check, index) for index, check in enumerate(type_checks.values()))
    )
    column_types = (
        values.withColumn("whole", parse_number("value", "bigint"))
        .groupBy("file_name", "index")
        .agg(
            lit(list(type_checks))[F.max(narrowest_type_index)].alias("type"),
            count("*").alias("count"),
        )
    )
    column_names = headers.select(
        "file_name", posexplode("header").alias("index", "column_name")
    )
    return column_names.join(column_types, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        "column_name",
        coalesce("type", lit("string")).alias("inferred_type"),
        coalesce("count", lit(0)).alias("filled_count"),
    )
