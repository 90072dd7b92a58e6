"""Readers for CSV, delimited and plain text. All of them split large files across multiple tasks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, from_csv, inline, when

from beatledger.functions import exact_column
from beatledger.functions.numbers import NUMBER_TYPES, parse_number
from beatledger.scratch import materialize
from beatledger.sources.schemas import to_ddl, column_name

# RFC 4180 read and write options: quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV representations of non-finite doubles.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def _cast_text(text: Column, data_type: str) -> Column:
    if data_type == "double":
        return when(text.isin(*_NON_FINITE), text.try_cast("double")).otherwise(
            parse_number(text, "double")
        )
    return (
        parse_number(text, data_type)
        if data_type in NUMBER_TYPES
        else text.try_cast(data_type)
    )


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.select(
        [
            _cast_text(exact_column(name), data_type).alias(name)
            for name, data_type in types.items()
        ]
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """Read a CSV file, using its header row as the column names.

    ``types`` maps column names to types and is matched by header, not by position, so columns may appear
    in any order. Extra columns remain strings, and unparseable numbers become null.
    ``options`` are passed to Spark's reader, for instance ``multiLine=True`` for values with line breaks.
    """
    df = spark.read.options(**{**CSV_DIALECT, "header": True, **options}).csv(path)
    if not types:
        return df
    types_by_header = {
        header: types.get(column_name(header), "string") for header in df.columns
    }
    return _cast_columns(df, types_by_header)


def read_delimited(
    spark: SparkSession, path: str, separator: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read headerless delimited text, one row per line, applying ``columns`` (name to type) by position.

    Missing fields and unparseable numbers become null, and extra fields are dropped. Lines are read
    as text first because the CSV reader skips those that contain only whitespace separators.
    """
    string_schema = to_ddl(dict.fromkeys(columns, "string"))
    record = from_csv("value", string_schema, {**CSV_DIALECT, "sep": separator})
    return _cast_columns(spark.read.text(path).select(inline(array(record))), columns)


def read_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a text file into a single string column, including empty lines."""
    return spark.read.text(path).toDF(column)


def read_numbered_lines(
    spark: SparkSession, path: str, pattern: str = "*"
) -> DataFrame:
    """Read the files matching a glob pattern as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Lines end at CRLF, LF or CR, and a byte order mark at the start of a file is dropped.
    Large files are read in parallel blocks. Each task numbers its own lines, and each block's numbers are
    then offset by the line count of the preceding blocks.
    """
    lines = materialize(
        spark.read.text(path, pathGlobFilter=pattern).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.max("id").alias("last_id"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.select(
        "file_name", "block", (last_line_no - col("last_id")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "block"]).selectExpr(
        "file_name", "id + shift AS line_no", "line_text"
    )
