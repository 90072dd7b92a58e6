"""Readers that load input tables by name, normalize their headers and cast columns to the declared types."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, struct

from beatledger.functions import literal_rows, evaluate_once
from beatledger.functions.dates import format_report_time
from beatledger.sources.schemas import PERIODS, TABLE_COLUMNS, column_name
from beatledger.sources.text_files import read_csv

# A job's input location: a directory of files named after their tables, or a mapping of table names to paths.
DataLocation = str | os.PathLike | Mapping[str, str]


def table_path(data: DataLocation, table: str, extension: str = "parquet") -> str:
    """Resolve the path of an input table."""
    if isinstance(data, Mapping):
        if table not in data:
            raise ValueError(f"No path was given for the table {table}.")
        return os.fspath(data[table])
    return f"{os.fspath(data).rstrip('/')}/{table}.{extension}"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Normalize column names and cast columns to the types declared for ``table``.

    This gives tables a consistent schema even if they have raw source headers or inferred types.
    Undeclared columns keep their types.
    """
    df = df.toDF(*map(column_name, df.columns))
    declared_types = TABLE_COLUMNS[table]
    casts = {}
    for name, actual_type in df.dtypes:
        if name == "date_rptd" and actual_type.startswith(("date", "timestamp")):
            casts[name] = format_report_time(name)
        elif declared_types.get(name, actual_type) != actual_type:
            casts[name] = col(name).try_cast(declared_types[name])
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read a Parquet table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(data, table)), table)


def read_csv_table(
    spark: SparkSession, data: DataLocation, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from a CSV table with a header row, parsing each only once."""
    df = conform_to_schema(
        read_csv(spark, table_path(data, table, "csv"), TABLE_COLUMNS[table]), table
    )
    require_columns(df, columns, table)
    return df.select(evaluate_once(struct(*columns)).alias("record")).select("record.*")


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing all of them."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the required columns: {', '.join(missing)}.")


def union_by_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same set of columns."""
    columns = dict.fromkeys(name for df in tables.values() for name in df.columns)
    for table, df in tables.items():
        require_columns(df, columns, table)
    return reduce(lambda left, right: left.unionByName(right), tables.values())


def read_incidents(
    spark: SparkSession, data: DataLocation, *, with_source: bool = False
) -> DataFrame:
    """Read incidents from all periods without deduplicating. ``with_source`` adds a ``source_table`` column."""
    periods = {table: read_table(spark, data, table) for table in PERIODS}
    if with_source:
        periods = {
            table: df.withColumn("source_table", lit(table))
            for table, df in periods.items()
        }
    return union_by_name(periods)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(inline(literal_rows(rows, schema)))
