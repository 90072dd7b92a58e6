"""Standardization of inconsistent values that split groups or exclude rows in the reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from beatledger.functions.cases import CLOSED_STATUSES, OPEN_STATUSES
from beatledger.functions.codes import TOKEN
from beatledger.functions.text import normalize_name
from beatledger.operators.codebook import codebook_entries
from beatledger.operators.joins import lookup_join
from beatledger.operators.ordering import min_row_per_group
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import INCIDENT_COLUMNS, PERIODS
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import (
    DataLocation,
    read_incidents,
    read_table,
    table_path,
)


def _mode_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent value per key as ``new_<column>``, breaking ties by the smallest value."""
    counts = (
        df.dropna(subset=[key, column])
        .groupBy(key, column)
        .agg((-count("*")).alias("rarity"))
    )
    return min_row_per_group(counts, [key], ["rarity", column]).select(
        key, col(column).alias(f"new_{column}")
    )


def _repair_code_lists(incidents: DataFrame, codebook: DataFrame) -> DataFrame:
    """Map each distinct ``mocodes`` value with at least one token to its repaired value, ``new_mocodes``."""
    code_lists = materialize(
        incidents.select("mocodes")
        .distinct()
        .withColumn("list_no", monotonically_increasing_id())
    )
    tokens = code_lists.select(
        "list_no",
        posexplode(regexp_extract_all("mocodes", lit(TOKEN), 0)).alias(
            "place", "token"
        ),
    )
    candidate_sql = """
        CASE WHEN length(token) < 4 THEN array(lpad(token, 4, '0'))
             WHEN token RLIKE '^.{4}_?.{4}$' THEN array(left(token, 4), right(token, 4))
        END AS reading
    """
    candidates = (
        tokens.selectExpr("token", candidate_sql)
        .filter("reading IS NOT NULL")
        .distinct()
    )
    lookup_codes = candidates.withColumn(
        "mo_code", explode(array_append("reading", col("token")))
    )
    matches_by_token = lookup_codes.join(
        codebook_entries(codebook), "mo_code", "left_semi"
    ).groupBy("token", "reading")
    corrections = matches_by_token.agg(
        expr("count(*) = size(reading) AND every(mo_code != token) AS fits")
    ).filter("fits")
    repaired_tokens = lookup_join(tokens, corrections, ["token"]).withColumn(
        "codes", coalesce("reading", array("token"))
    )
    ordered_codes = flatten(sort_array(collect_list(struct("place", "codes")))["codes"])
    repaired_lists = repaired_tokens.groupBy("list_no").agg(
        array_join(array_distinct(ordered_codes), " ").alias("new_mocodes")
    )
    return code_lists.join(repaired_lists, "list_no").drop("list_no")


def incident_repair(
    spark: SparkSession, data: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Standardize area names, offence descriptions, statuses and MO codes without dropping any rows.

    Areas and offences take their most frequent spelling. Known statuses are trimmed and uppercased. Unknown
    tokens are zero-padded or split in two if that yields valid codes, and each code list is deduplicated.
    The output directory holds one table per period, ready for reporting, and the ``changes`` audit log.
    """
    output_root = output_path(spark, output_dir, "incident_repair")
    incidents = read_incidents(spark, data, with_source=True).withColumn(
        "offence", normalize_name("crm_cd_desc")
    )
    df = lookup_join(incidents, _mode_by_key(incidents, "area", "area_name"), ["area"])
    df = lookup_join(df, _mode_by_key(incidents, "offence", "crm_cd_desc"), ["offence"])
    df = lookup_join(
        df,
        _repair_code_lists(incidents, read_table(spark, data, "mo_codes")),
        ["mocodes"],
    )
    status = normalize_name("status")
    repaired_columns = {
        "area_name": coalesce("new_area_name", "area_name"),
        "crm_cd_desc": col("new_crm_cd_desc"),
        "mocodes": col("new_mocodes"),
        "status": when(status.isin(*OPEN_STATUSES, *CLOSED_STATUSES), status).otherwise(
            col("status")
        ),
    }
    changes = (
        when(
            ~new_value.eqNullSafe(col(name)),
            struct(
                lit(name).alias("column_name"),
                col(name).alias("old_value"),
                new_value.alias("new_value"),
            ),
        )
        for name, new_value in repaired_columns.items()
    )
    df = materialize(
        df.withColumns({**repaired_columns, "changes": array_compact(array(*changes))})
    )

    def write_period(table: str) -> DataFrame:
        period_df = df.filter(col("source_table") == table).selectExpr(
            *INCIDENT_COLUMNS, "size(changes) > 0 AS repaired"
        )
        return write_table(period_df, table_path(output_root, table))

    write_table(
        df.select("source_table", "dr_no", inline("changes")), f"{output_root}/changes"
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write_period, table) for table in PERIODS)),
    )
