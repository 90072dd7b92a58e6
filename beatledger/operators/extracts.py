"""Parse incoming CSV extracts, given as rows of ``file_name``, ``line_no`` and ``line_text``.

Each file has its own header, whose columns may be padded, renamed, reordered, missing or added. Headers
are joined to the lines, so one large file is parsed with the same parallelism as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    transform,
    translate,
    trim,
    when,
)

from beatledger.functions.numbers import NUMBER_TYPES, parse_number
from beatledger.functions.records import split_record, unquote
from beatledger.operators.joins import broadcast_or_salted_join, ensure_min_partitions
from beatledger.scratch import materialize
from beatledger.sources.schemas import INCIDENT_COLUMNS

LINE_KEY = ["file_name", "line_no"]


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_line`` and its parsed fields as ``header`` (null if malformed)."""
    first_lines = lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header_line")
    )
    return materialize(
        first_lines.withColumn(
            "header", transform(split_record("header_line"), unquote)
        )
    )


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to ``headers``, dropping empty lines and every occurrence of the file's header line."""
    with_headers = broadcast_or_salted_join(
        lines.filter("line_text != ''"), headers, ["file_name"]
    )
    return with_headers.filter("line_text != header_line")


def split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split :func:`data_lines` into ``fields``, leaving quotes in place.

    ``fields`` is null if the line or its header has invalid quoting, or if their field counts differ.
    """
    split = data_lines(ensure_min_partitions(lines), headers).withColumn(
        "fields", split_record("line_text")
    )
    return split.withColumn(
        "fields", when(array_size("fields") == array_size("header"), col("fields"))
    )


def parse_incident_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into the incident columns using its file's header, and add a ``malformed`` flag.

    Missing columns, empty fields and unparseable numbers become null, as do all fields of a malformed line.
    """
    header_names = transform(
        "header", lambda name: translate(lower(trim(name)), " ", "_")
    )
    expected_cols = lit(list(INCIDENT_COLUMNS))
    indexes = transform(
        expected_cols,
        lambda column: array_position(header_names, column).cast("int") - 1,
    )
    raw_records = split_data_lines(
        lines, headers.withColumn("indexes", indexes)
    ).select(
        *LINE_KEY,
        "line_text",
        col("fields").isNull().alias("malformed"),
        *(
            unquote(expr(f"get(fields, indexes[{i}])")).alias(name)
            for i, name in enumerate(INCIDENT_COLUMNS)
        ),
    )
    return raw_records.withColumns(
        {
            name: (
                parse_number(name, data_type)
                if data_type in NUMBER_TYPES
                else nullif(name, lit(""))
            )
            for name, data_type in INCIDENT_COLUMNS.items()
        }
    )


def load_incident_lines(
    lines: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the typed records and the malformed lines with their original text."""
    parsed = parse_incident_lines(lines, headers)
    parsed = materialize(
        parsed.withColumn("line_text", when(col("malformed"), col("line_text")))
    )
    records = parsed.filter("NOT malformed").select(*LINE_KEY, *INCIDENT_COLUMNS)
    return records, parsed.filter("malformed").select(*LINE_KEY, "line_text")
