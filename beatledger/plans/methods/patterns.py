"""Pattern mining over MO codes. Each report's codes are treated as a set, ignoring order and duplicates."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from beatledger.functions import evaluate_once
from beatledger.functions.cases import is_solved
from beatledger.functions.codes import token_set
from beatledger.operators.itemsets import frequent_itemsets
from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.operators.similarity import best_matches
from beatledger.scratch import materialize
from beatledger.sources.tables import DataLocation, read_incidents


def _build_code_baskets(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, int]:
    """Return each distinct code list with its row count as ``support``, and the number of rows with any code."""
    by_code_list = read_incidents(spark, data).groupBy("mocodes")
    counts = by_code_list.agg(
        count("*").alias("support"), count_if(is_solved()).alias("solved")
    )
    baskets = materialize(
        counts.select(token_set().alias("items"), "support", "solved")
    )
    return (
        baskets,
        baskets.filter(F.size("items") > 0).agg(F.sum("support")).first()[0] or 0,
    )


def mo_code_pairs(
    spark: SparkSession, data: DataLocation, *, min_rows: int = 5
) -> DataFrame:
    """Find pairs of co-occurring MO codes and compute their lift."""
    baskets, total_rows = _build_code_baskets(spark, data)
    singletons, pairs = frequent_itemsets(baskets, min_rows, max_size=2)
    pairs = pairs.selectExpr(
        "substring_index(itemset, ' ', 1) AS code_a",
        "substring_index(itemset, ' ', -1) AS code_b",
        "support AS together",
    )
    pairs = broadcast_or_salted_join(
        pairs, singletons.toDF("code_a", "rows_a"), ["code_a"]
    )
    pairs = broadcast_or_salted_join(
        pairs, singletons.toDF("code_b", "rows_b"), ["code_b"]
    )
    lift = f"together * {total_rows}D / (double(rows_a) * rows_b) AS lift"
    return pairs.selectExpr("code_a", "code_b", "together", "rows_a", "rows_b", lift)


def frequent_mo_sets(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_rows: int = 5,
    one_in: int = 10_000,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of MO codes and compute the solved rate of each.

    A set of two or more codes is frequent if it appears in at least ``min_rows`` rows and in at least
    ``1 / one_in`` of the rows that have any code.
    """
    baskets, total_rows = _build_code_baskets(spark, data)
    levels = frequent_itemsets(
        baskets, max(min_rows, total_rows / one_in), max_size, measures=["solved"]
    )
    levels_with_size = (
        level.withColumn("set_size", lit(size))
        for size, level in enumerate(levels, start=1)
    )
    itemsets = reduce(lambda acc, df: acc.union(df), levels_with_size).filter(
        "set_size >= 2"
    )
    return itemsets.selectExpr(
        "itemset AS code_set",
        "set_size",
        "support AS support_rows",
        "solved / support AS solved_rate",
    )


def similar_solved_cases(
    spark: SparkSession,
    data: DataLocation,
    *,
    min_similarity: float = 0.7,
    min_codes: int = 4,
) -> DataFrame:
    """Match each open case to the solved case in the same area with the most similar MO codes.

    Matches are scored by Jaccard similarity. Reports with fewer than ``min_codes`` codes are excluded
    because they carry too little information to compare.
    """
    reports = read_incidents(spark, data).filter(
        "dr_no IS NOT NULL AND area IS NOT NULL"
    )
    code_sets = reports.select(
        col("dr_no").alias("id"),
        col("area").alias("group"),
        (~is_solved()).alias("is_query"),
        evaluate_once(token_set()).alias("tokens"),
    )
    threshold = Fraction(min_similarity).limit_denominator(1_000)
    return best_matches(code_sets, threshold, min_codes).toDF(
        "dr_no", "match_dr_no", "similarity"
    )
