"""Bin packing of documents into as few training sequences as possible, without splitting documents that fit.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired greedily: the longest
piece with the longest other piece that fits. Smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built from a histogram of lengths. The plan covers
the entire corpus, but its size depends on the capacity rather than the corpus size. Each piece's placement
is then derived from its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from beatledger.llm import arrays
from beatledger.llm.batches import Batches, map_batches, text_slices
from beatledger.llm.numbering import with_row_index
from beatledger.llm.tokens import ENCODING_SLICE_BYTES, SharedTokenizer
from beatledger.scratch import materialize_parquet
from beatledger.sources.tables import create_local_df


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length pieces to consecutive sequences, in rank order.

    ``each`` is the number of pieces per sequence, placed starting at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _Packer:
    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = length_counts
        self.capacity = capacity
        self.left = dict(length_counts)
        self.placements: list[Placement] = []
        self.runs: list[_SequenceRun] = []
        self.sequences = 0

    def _open(self, count: int) -> _SequenceRun:
        self.sequences += count
        return _SequenceRun(self.capacity, self.sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, per_sequence: int = 1
    ) -> _SequenceRun:
        first_rank = self.counts[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                run.count * per_sequence,
                run.first,
                per_sequence,
                self.capacity - run.gap,
            )
        )
        self.left[length] -= run.count * per_sequence
        return run._replace(gap=run.gap - length * per_sequence)

    def match_large(self) -> None:
        large_lengths = sorted(
            length
            for length, count in self.left.items()
            if count and 3 * length > self.capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            candidates = large_lengths if self.left[longest] > 1 else large_lengths[:-1]
            best_match = candidates[
                : bisect_right(candidates, self.capacity - longest)
            ][-1:]
            lengths = [longest, *best_match]
            run = self._open(
                min(self.left[length] // lengths.count(length) for length in lengths)
            )
            for length in lengths:
                run = self._place(run, length)
                if not self.left[length]:
                    large_lengths.pop(bisect_left(large_lengths, length))
            insort(self.runs, run)

    def best_fit(self, length: int) -> None:
        while self.left[length]:
            best_index = bisect_left(self.runs, (length,))
            if best_index < len(self.runs):
                run = self.runs.pop(best_index)
            else:
                run = self._open(-(-self.left[length] // (self.capacity // length)))
            # A sequence remains the best fit after receiving a piece, so fill it before moving to the next one.
            per_sequence = min(run.gap // length, self.left[length])
            num_filled = min(run.count, self.left[length] // per_sequence)
            insort(
                self.runs,
                self._place(run._replace(count=num_filled), length, per_sequence),
            )
            if num_filled < run.count:
                insort(
                    self.runs,
                    _SequenceRun(
                        run.gap, run.first + num_filled, run.count - num_filled
                    ),
                )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``length_counts[length]`` pieces of each length (1 to ``capacity``) to sequences numbered from 0."""
    packer = _Packer(length_counts, capacity)
    packer.match_large()
    for length in sorted(length_counts, reverse=True):
        packer.best_fit(length)
    return packer.placements


def _chunk_documents(
    batches: Batches, tokenizer: SharedTokenizer, end_id: int, capacity: int
) -> Batches:
    for batch in batches:
        for row_slice in text_slices(batch["text"], ENCODING_SLICE_BYTES):
            ids, offsets = tokenizer.encoder.encode(batch["text"][row_slice], end_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_index = arrays.list_parent_indices(piece_counts)
            piece_index = arrays.concat_ranges(0, piece_counts)
            end = token_counts[doc_index] - capacity * (
                piece_counts[doc_index] - 1 - piece_index
            )
            length = np.minimum(end, capacity)
            packed_ids = arrays.binary_array(ids, arrays.lengths_to_offsets(length))
            columns = [
                batch["doc_id"][row_slice].take(doc_index),
                piece_index.astype(np.int32),
                end - length,
                length,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    *,
    end_id: int,
    capacity: int = 1024,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, packed ``ids``, ``sequence_id`` and
    ``offset``. ``start`` is the piece's position in its document and ``offset`` is its position in its sequence.
    Pieces within a sequence are contiguous.

    ``end_id`` is appended to every document, so a null or empty text produces one token. Only documents longer
    than the capacity are split; the first piece may be shorter, and the rest are full length.

    Equal-length pieces are placed in document id order, nulls first, so the result is independent of input order
    and partitioning. Rows are not deduplicated. Other columns are dropped, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer.check_id(end_id)
    texts_df = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    chunk_fn = partial(
        _chunk_documents, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    pieces_df = materialize_parquet(
        map_batches(
            texts_df,
            chunk_fn,
            "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        )
    )

    plan = plan_packing(dict(pieces_df.groupBy("length").count().collect()), capacity)
    placements_df = create_local_df(
        documents.sparkSession,
        plan,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )
    ranked_df = with_row_index(
        pieces_df, "rank", "doc_id", ["piece", "start", "ids"], within=["length"]
    )
    placed_df = ranked_df.join(broadcast(placements_df), "length").filter(
        "rank - first_rank BETWEEN 0 AND count - 1"
    )
    return placed_df.select(
        *pieces_df.columns,
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("offset + (rank - first_rank) % each * length").alias("offset"),
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence.

    Each row contains the sequence's packed ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
