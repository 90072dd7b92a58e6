"""Find the most likely offence per code set under a naive Bayes model, without producing a row per candidate.

The most frequent offences are scored in one vectorized pass within each task. The rest share a single column
holding their maximum weights, which gives an upper bound on their scores. They are scored individually only for
code sets where that bound exceeds the best score. The limits below affect performance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    size,
    struct,
)

from beatledger.operators.joins import broadcast_or_salted_join, spread
from beatledger.operators.ordering import top_per_group
from beatledger.scratch import materialize_parquet

# Number of most frequent offences scored in the vectorized pass.
LEADING_OFFENCES = 255

# Number of codes whose bonuses are broadcast. Bonuses for other codes are joined to the sets that contain them.
COMMON_CODES = 8_192

_Batches = Iterator[pa.RecordBatch]


def _tokens(sets: DataFrame) -> DataFrame:
    return sets.select(
        "code_set", size("terms").alias("size"), explode("terms").alias("token")
    )


def _score_top_candidates(
    sets: DataFrame, offence_params: pa.Table, common_bonuses: pa.Table
) -> DataFrame:
    """Return each set's best leading ``offence_no`` and ``score``, with ``terms`` only if the upper bound is higher."""
    num_leading = LEADING_OFFENCES
    unseen_score = np.iinfo(np.int64).min
    prior, per_token = (
        offence_params.sort_by("column")[name].to_numpy()
        for name in ("prior", "per_token")
    )
    codes = pc.unique(common_bonuses["token"])
    # The last row stays zero and is used for codes that are not broadcast.
    bonus_matrix = np.zeros((len(codes) + 1, len(prior)), np.int64)
    bonus_matrix[
        pc.index_in(common_bonuses["token"], codes).to_numpy(),
        common_bonuses["column"].to_numpy(),
    ] = common_bonuses["bonus"].to_numpy()
    broadcast_bonuses = sets.sparkSession.sparkContext.broadcast((codes, bonus_matrix))

    def score_batches(batches: _Batches) -> _Batches:
        common_codes, bonuses = broadcast_bonuses.value
        for batch in (
            input_batch[offset : offset + 1_000]
            for input_batch in batches
            for offset in range(0, len(input_batch), 1_000)
        ):
            terms, rare_bonuses = batch["terms"], batch["rare"]
            sizes = terms.value_lengths().to_numpy()
            code_idx = (
                pc.index_in(terms.flatten(), common_codes)
                .fill_null(len(common_codes))
                .to_numpy()
            )
            starts = np.cumsum(sizes) - sizes
            row_idx = np.arange(len(batch))
            bonus_sums = bonuses[code_idx[starts]]
            parent_idx = np.repeat(
                row_idx, rare_bonuses.value_lengths().fill_null(0).to_numpy()
            )
            column_idx, bonus = (
                field.to_numpy() for field in rare_bonuses.flatten().flatten()
            )
            np.add.at(bonus_sums, (parent_idx, column_idx), bonus)
            for position in range(1, sizes.max()):
                row_idx = row_idx[sizes[row_idx] > position]
                bonus_sums[row_idx] += bonuses[code_idx[starts[row_idx] + position]]
            # Bonuses are always positive, so a zero sum means the offence never occurred with any of the codes.
            scores = np.where(
                bonus_sums > 0,
                bonus_sums + prior + sizes[:, None] * per_token,
                unseen_score,
            )
            best_scores = scores[:, :num_leading].max(axis=1)
            offence_numbers = pa.array(
                scores[:, :num_leading].argmax(axis=1) + 1,
                mask=best_scores == unseen_score,
            )
            unresolved_terms = terms.take(
                pa.array(np.arange(len(batch)), mask=scores[:, -1] <= best_scores)
            )
            yield pa.record_batch(
                {
                    "code_set": batch["code_set"],
                    "offence_no": offence_numbers,
                    "score": best_scores,
                    "terms": unresolved_terms,
                }
            )

    return sets.mapInArrow(
        score_batches,
        "code_set bigint, offence_no bigint, score bigint, terms array<string>",
    )


def most_likely_offences(
    sets: DataFrame, offences: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return ``code_set`` and ``offence_no`` for each set with a known code. Ties go to the more frequent offence.

    ``sets`` must be materialized, with a unique ``code_set`` for each non-empty list of ``terms``.
    """
    if offences.isEmpty():
        return sets.selectExpr("code_set", "bigint(NULL) AS offence_no").limit(0)
    column_idx = least(col("offence_no") - 1, lit(LEADING_OFFENCES)).alias("column")
    offence_params = offences.groupBy(column_idx).agg(
        *(F.max(name).alias(name) for name in ("prior", "per_token"))
    )
    bonuses = materialize_parquet(
        weights.groupBy("token", column_idx).agg(F.max("bonus").alias("bonus"))
    )
    common_codes = broadcast(
        bonuses.groupBy("token")
        .count()
        .orderBy(desc("count"), "token")
        .limit(COMMON_CODES)
    )
    common_bonuses = bonuses.join(common_codes, "token", "left_semi")
    rare_bonuses = materialize_parquet(bonuses.join(common_codes, "token", "left_anti"))
    bonus_list = collect_list(struct("column", "bonus")).alias("rare")
    rare_bonuses = (
        broadcast_or_salted_join(_tokens(sets), rare_bonuses, ["token"])
        .groupBy("code_set")
        .agg(bonus_list)
    )
    sets = spread(sets, "code_set").join(rare_bonuses, "code_set", "left")
    top_candidates = materialize_parquet(
        _score_top_candidates(sets, offence_params.toArrow(), common_bonuses.toArrow())
    )

    unresolved = top_candidates.filter("terms IS NOT NULL")
    tail_weights = weights.filter(col("offence_no") > LEADING_OFFENCES)
    scores = broadcast_or_salted_join(
        _tokens(unresolved), tail_weights, ["token"]
    ).groupBy("code_set", "offence_no")
    scores = scores.agg(expr("max(prior + size * per_token) + sum(bonus) AS score"))
    scores = scores.unionByName(
        unresolved.drop("terms").filter("offence_no IS NOT NULL")
    )
    rescored = top_per_group(scores, ["code_set"], [desc("score"), "offence_no"], 1)
    resolved = top_candidates.filter("terms IS NULL AND offence_no IS NOT NULL")
    return resolved.select("code_set", "offence_no").union(
        materialize_parquet(rescored.select("code_set", "offence_no"))
    )
