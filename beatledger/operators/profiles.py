"""Column statistics for validating a converted table against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from beatledger.functions import literal_rows


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``data_type``, ``row_count``, ``null_count`` and ``distinct_count`` per column.

    The input is unpivoted into a narrow table with one value column per data type, so all columns are
    profiled with one scan and one shuffle of distinct values.
    """
    types = [data_type for _, data_type in df.dtypes]
    value_cols = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(types))
    }
    stack_args = ", ".join(
        f"{index}, c{index} IS NULL, "
        + ", ".join(
            f"c{index}" if dtype == col_type else "NULL" for dtype in value_cols
        )
        for index, col_type in enumerate(types)
    )
    unpivoted = df.toDF(*(f"c{index}" for index in range(len(types)))).selectExpr(
        f"stack({len(types)}, {stack_args}) AS (index, missing, {', '.join(value_cols.values())})"
    )
    stats_sql = ", ".join(
        f"struct(coalesce(sum(count) FILTER (WHERE index = {index}), 0) AS row_count,"
        f" coalesce(sum(count) FILTER (WHERE index = {index} AND missing), 0) AS null_count,"
        f" count_if(index = {index} AND NOT missing) AS distinct_count)"
        for index in range(len(types))
    )
    column_metadata = literal_rows(df.dtypes, "column_name string, data_type string")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .agg(expr(f"array({stats_sql}) AS figures"))
        .select(posexplode("figures"))
        .select(column_metadata[col("pos")].alias("name"), "col")
        .select("name.*", "col.*")
    )
