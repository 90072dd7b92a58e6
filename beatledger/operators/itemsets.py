"""Level-wise (Apriori) mining of frequent itemsets of bounded size (Agrawal and Srikant, 1994).

MLlib's FP-growth supports neither weights nor a size limit, and builds a whole tree in each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode

from beatledger.operators.joins import fits_broadcast, salted_join
from beatledger.scratch import materialize


def frequent_itemsets(
    baskets: DataFrame, min_support: float, max_size: int, measures: Sequence[str] = ()
) -> list[DataFrame]:
    """Return the itemsets that meet ``min_support``, as one DataFrame per size from 1 to ``max_size``.

    ``baskets`` must be materialized and have ``items``, a sorted array of distinct strings without spaces,
    and ``support``, the basket's weight. Each result has ``itemset``, its items joined by spaces, and
    the sums of ``support`` and of any additional ``measures``.

    Only the frequent subsets of a basket are extended, so the cost of a large basket scales with the
    frequent itemsets it contains rather than with all its combinations.
    """
    sum_cols = ["support", *measures]
    candidates = baskets.select("*", posexplode("items").alias("last", "itemset"))
    levels = []
    for size in range(1, max_size + 1):
        totals = candidates.groupBy("itemset").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        levels.append(materialize(totals.filter(col("support") >= min_support)))
        if size < max_size:
            candidates = _extend_itemsets(candidates, levels[-1].select("itemset"))
    return levels


def _extend_itemsets(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Extend candidates by each later basket item, keeping those whose prefix and suffix are both frequent."""
    can_broadcast = fits_broadcast(frequent)

    def filter_frequent(df: DataFrame, column: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(frequent.toDF(column)), column, "left_semi")
        return salted_join(
            materialize(df), frequent.toDF(column), [column], "left_semi"
        )

    extended = (
        filter_frequent(candidates.filter("last + 1 < size(items)"), "itemset")
        .withColumn("last", expr("explode(sequence(last + 1, size(items) - 1))"))
        .withColumn("itemset", expr("concat(itemset, ' ', items[last])"))
        .withColumn("tail", expr("substring(itemset, instr(itemset, ' ') + 1)"))
    )
    return filter_frequent(extended, "tail").drop("tail")
