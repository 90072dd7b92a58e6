"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices, so a score is the sum of ``m`` partial scores, and each task holds
``m`` partial score lists per query (Cao and Wang, "Efficient top-k query calculation in distributed
networks", 2004).

1. Take the top ``k`` entries of each list. The k-th highest total score among them is a safe cutoff.
2. Broadcast the cutoffs. A row can only reach a cutoff if one of its partial scores is at least ``cutoff / m``,
   so entries below that uniform threshold can be pruned.
3. Look up the remaining partial scores of the surviving rows, and rank the rows that reach the cutoff.

All slices of a row are in the same task, so the lookup needs no join, and a task emits at most ``k`` rows per query.
Queries are broadcast in blocks of bounded size; candidates are never replicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    size,
    transform,
)

from beatledger.llm import arrays
from beatledger.llm.batches import Batches, map_batches
from beatledger.llm.numbering import with_row_index
from beatledger.operators.ordering import top_per_group
from beatledger.scratch import materialize_parquet

# Approximate memory budget for one query block, including the results a task buffers for it.
QUERY_BLOCK_BYTES = 32 << 20

_QUERIES_PER_TILE = 64
_NO_CUTOFF = -(2**62)
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_ENTRY_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is so large
    (2**31) that scores could overflow 64 bits. Duplicate ids are resolved by keeping the vector that sorts first.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    vector = transform(scaled, lambda x: floor(x))
    return materialize_parquet(
        valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
            F.min(vector).alias("vector")
        )
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[arrays.list_parent_indices(lengths), arrays.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _best(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` entries per query. Each column of ``entries`` is a (query, row, score) triple."""
    entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    return entries[
        :, np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0]) < k
    ]


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search for one broadcast query block, given as ascending query ids and a query matrix."""

    block: Broadcast
    k: int
    slices: int
    skip_own_id: bool

    def _score_lists(
        self, candidates: pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query tile with its partial scores, indexed by slice, query and candidate."""
        query_ids, queries = self.block.value
        candidate_ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates["vector"], queries.shape[1])
        # Multiplying doubles is much faster, and is exact as long as every sum fits in 53 bits.
        if int(np.abs(queries).sum(axis=1).max()) * int(np.abs(vectors).max()) < 2**53:
            queries = queries.astype(float)
            vectors = vectors.astype(float)
        slice_pairs = list(
            zip(
                np.array_split(queries, self.slices, axis=1),
                np.array_split(vectors, self.slices, axis=1),
            )
        )
        for start in range(0, len(queries), _QUERIES_PER_TILE):
            tile = slice(start, start + _QUERIES_PER_TILE)
            partial_scores = np.array(
                [
                    query_slice[tile] @ vector_slice.T
                    for query_slice, vector_slice in slice_pairs
                ],
                np.int64,
            )
            if self.skip_own_id:
                query_idx, self_match_idx = np.nonzero(
                    query_ids[tile, None] == candidate_ids
                )
                partial_scores[:, query_idx, self_match_idx] = _EXCLUDED_SCORE
            yield tile, partial_scores

    def scan(self, batches: Batches, cutoffs: Broadcast | None) -> Batches:
        """Yield the partition's top entries, drawn from each list's top ``k`` or, given cutoffs, all rows that reach them."""
        query_ids = self.block.value[0]
        top_entries = np.empty((3, 0), np.int64)
        for candidates in batches:
            entry_chunks = [top_entries]
            for tile, partial_scores in self._score_lists(candidates):
                if cutoffs is None:
                    cutoff = np.full(partial_scores.shape[1], _NO_CUTOFF)
                    top_k_start = max(len(candidates) - self.k, 0)
                    is_selected = np.zeros(partial_scores.shape, bool)
                    np.put_along_axis(
                        is_selected,
                        np.argpartition(partial_scores, top_k_start)[..., top_k_start:],
                        True,
                        axis=2,
                    )
                    is_selected &= partial_scores != _EXCLUDED_SCORE
                else:
                    cutoff = cutoffs.value[tile]
                    is_selected = partial_scores >= -(-cutoff[:, None] // self.slices)
                query_idx, candidate_idx = np.nonzero(is_selected.any(axis=0))
                scores = partial_scores[:, query_idx, candidate_idx].sum(axis=0)
                entries = np.stack(
                    [
                        query_ids[tile][query_idx],
                        candidates["vec_id"].to_numpy()[candidate_idx],
                        scores,
                    ]
                )
                entry_chunks.append(
                    _best(entries[:, scores >= cutoff[query_idx]], self.k)
                )
            top_entries = _best(np.hstack(entry_chunks), self.k)
        yield pa.record_batch(list(top_entries), names=["query_id", "vec_id", "score"])

    def run(self, candidates: DataFrame) -> DataFrame:
        """Run all three phases and return the top ``k`` candidates for each query in the block."""

        def rank_candidates(cutoffs: Broadcast | None) -> DataFrame:
            entries = map_batches(
                candidates, partial(self.scan, cutoffs=cutoffs), _ENTRY_SCHEMA
            )
            return top_per_group(
                entries, ["query_id"], [desc("score"), "vec_id"], self.k, "rank"
            )

        query_ids = self.block.value[0]
        kth_entries = rank_candidates(None).filter(col("rank") == self.k).toArrow()
        cutoffs = np.full(len(query_ids), _NO_CUTOFF)
        cutoffs[np.searchsorted(query_ids, kth_entries["query_id"].to_numpy())] = (
            kth_entries["score"].to_numpy()
        )
        broadcast_cutoffs = candidates.sparkSession.sparkContext.broadcast(cutoffs)
        result = materialize_parquet(
            rank_candidates(broadcast_cutoffs).select(
                "query_id", "rank", "vec_id", "score"
            )
        )
        broadcast_cutoffs.destroy()
        return result


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    slices: int = 2,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs come from :func:`quantize_embeddings`. Ties go to the smaller id, and shorter vectors are zero-padded.
    ``skip_own_id`` excludes the candidate with the same id as the query. ``slices`` only affects performance.
    Other columns are dropped. The result is empty if either input is empty.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be at least 1.")
    spark = queries.sparkSession
    candidates = candidates.select("vec_id", "vector")
    queries = materialize_parquet(
        with_row_index(queries.select("vec_id", "vector"), "place", "vec_id")
    )
    sizes = queries.unionByName(candidates, allowMissingColumns=True).agg(
        count("place"), F.max(size("vector"))
    )
    num_queries, dimensions = sizes.first()
    dimensions = dimensions or 1
    queries_per_block = max(1, QUERY_BLOCK_BYTES // (8 * (dimensions + 3 * k)))

    results = [
        spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        ).limit(0)
    ]
    for start in range(0, num_queries, queries_per_block):
        block_queries = (
            queries.filter(col("place").between(start, start + queries_per_block - 1))
            .toArrow()
            .sort_by("vec_id")
        )
        matrix = _to_matrix(block_queries["vector"].combine_chunks(), dimensions)
        block = spark.sparkContext.broadcast(
            (block_queries["vec_id"].to_numpy(), matrix)
        )
        results.append(_BlockSearch(block, k, slices, skip_own_id).run(candidates))
        block.destroy()
    return reduce(DataFrame.union, results)
