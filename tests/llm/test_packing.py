"""Test the histogram-based packing plan against per-chunk bin packing, and packed tokens against the tokenizer."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from beatledger.llm import queries
from beatledger.llm.packing import assemble_sequences, pack_documents, plan_packing
from beatledger.llm.tokens import unpack_id_array
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    encode_whole_text,
)


def reference_pack(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        longest = large_lengths.pop()
        paired_length = max(
            (length for length in large_lengths if longest + length <= capacity),
            default=0,
        )
        if paired_length:
            large_lengths.remove(paired_length)
        fill_levels.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        )
        if best_fit:
            fill_levels.remove(best_fit)
        fill_levels.append(best_fit + length)
    return sorted(fill_levels)


def check_contiguous_fills(placements):
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    assert list(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return sorted(map(sum, lengths_by_sequence.values()))


def chunk_documents(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*encode_whole_text(tokenizer, text), 2]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, chunk_index, start, end - start, ids[start:end]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(strategies.data(), strategies.integers(1, 40))
def test_plan_matches_reference_packing(data, capacity):
    counts = data.draw(
        strategies.dictionaries(
            strategies.integers(1, capacity), strategies.integers(1, 12)
        )
    )
    chunks = [
        (group, index)
        for group in plan_packing(counts, capacity)
        for index in range(group.count)
    ]
    ranks = sorted((group.length, group.first_rank + index) for group, index in chunks)
    assert ranks == sorted(
        (length, rank) for length, count in counts.items() for rank in range(count)
    )
    placements = [
        (
            group.first_sequence + index // group.each,
            group.offset + index % group.each * group.length,
            group.length,
        )
        for group, index in chunks
    ]
    assert check_contiguous_fills(placements) == reference_pack(
        list(Counter(counts).elements()), capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(10**8, 10**9, 1024).tolist(), 1)
    )
    assert len(plan_packing(counts, 1024)) < 10_000


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    spark, byte_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 30_000),
        *(generate_text(seed, seed % 23) for seed in range(90)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "copy"), (3, "copy")]
    corpus_dfs = (
        make_documents_df(spark, rows, num_partitions).withColumn("length", lit("old"))
        for num_partitions in (1, 4)
    )
    packed_df, multi_partition_df = (
        pack_documents(corpus_df, byte_tokenizer, end_id=2, capacity=64)
        for corpus_df in corpus_dfs
    )
    assert_same_rows(multi_partition_df, collect_tuples(packed_df))
    token_ids_df = packed_df.withColumn("ids", unpack_id_array("ids", 2))
    assert_same_rows(
        token_ids_df.drop("sequence_id", "offset"),
        chunk_documents(rows, byte_tokenizer, 64),
    )
    placements = collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    assert check_contiguous_fills(placements) == reference_pack(
        [length for *_, length in placements], 64
    )

    chunks_by_sequence = defaultdict(list)
    for row in token_ids_df.orderBy("offset").collect():
        chunks_by_sequence[row.sequence_id].append(row)
    expected = [
        (
            sequence_id,
            sum((row.ids for row in rows), []),
            [row.doc_id for row in rows],
            [0, *accumulate(row.length for row in rows[:-1])],
        )
        for sequence_id, rows in chunks_by_sequence.items()
    ]
    assert_same_rows(
        assemble_sequences(packed_df).withColumn("ids", unpack_id_array("ids", 2)),
        expected,
    )


def test_empty_input(spark, byte_tokenizer):
    assert (
        pack_documents(make_documents_df(spark, []), byte_tokenizer, end_id=2).collect()
        == []
    )


def test_sample_corpus_packs_with_high_utilization(spark, city, byte_tokenizer):
    chunks = chunk_documents(
        collect_tuples(queries.read_corpus_table(spark, city).select("doc_id", "text")),
        byte_tokenizer,
        1024,
    )
    actual = collect_tuples(queries.packed_pieces(spark, city))
    assert sorted(row[:5] for row in actual) == sorted(
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in chunks
    )
    fill_levels = check_contiguous_fills(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in actual
    )
    assert fill_levels[-1] <= 1024
    assert sum(fill_levels) > 0.98 * 1024 * len(fill_levels)
