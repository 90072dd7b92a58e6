"""Helpers for comparing job output with its reference SQL query or with expected rows computed in Python."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(map(_normalize_value, value))


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.10g}"))
    return (0, 0) if value is None else (2, value)


def _is_close(found, expected) -> bool:
    if isinstance(found, tuple) and isinstance(expected, tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def assert_same_rows(df: DataFrame, expected: Iterable) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and allowing for floating-point error."""
    actual, expected = sorted(collect_tuples(df), key=_sort_key), sorted(
        map(_normalize_value, expected), key=_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}; (found, expected): {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (found, expected): {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as the query returns over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(df, expected.to_pylist())


def read_report_lines(report_dir: Path, single: bool = True) -> list[str]:
    """Read the lines of a report's part files in file name order."""
    files = sorted(report_dir.glob("part-*"))
    assert len(files) == 1 or not single
    return [line for file in files for line in file.read_text("utf-8").splitlines()]
