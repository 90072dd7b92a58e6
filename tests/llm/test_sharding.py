"""Test the Feistel permutation, shard assignment and shard file output."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from beatledger.llm import queries
from beatledger.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(3 * 10**12, seed).forward(indices) for seed in (0, -1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, positions_b, np.roll(positions_a, 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )
    with pytest.raises(ValueError, match="can be permuted"):
        FeistelPermutation(5).forward([5])


def test_shard_assignment_depends_on_key_order_not_partitioning(spark):
    ids = sorted(
        [
            -(2**63),
            2**63 - 1,
            *range(2**60, 2**60 + 50),
            *(number**3 for number in range(-50, 51)),
        ]
    )
    positions = (
        FeistelPermutation(len(ids), seed=9).forward(np.arange(len(ids))).tolist()
    )
    expected = [
        (doc_id, position % 8, position // 8)
        for doc_id, position in zip(ids, positions)
    ]
    for num_partitions in (1, 5):
        input_df = make_documents_df(
            spark, [(doc_id, "same") for doc_id in reversed(ids)], num_partitions
        )
        assert_same_rows(
            assign_shards(input_df, 8, seed=9).select("doc_id", "shard", "slot"),
            expected,
        )


def test_edge_case_rows_get_unique_slots(spark):
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "copy")] * 5
        + [(1, "long " * 200_000)]
    )
    input_df = make_documents_df(spark, rows).withColumns(
        {"_range": create_map(lit(1), lit(2)), "shard": lit("old")}
    )
    result_df = assign_shards(input_df, 3)
    assert sorted(collect_tuples(result_df.select(col("slot") * 3 + col("shard")))) == [
        (position,) for position in range(len(rows))
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", col("_range")[1]),
        [(*row, 2) for row in rows],
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, [(doc_id, "") for doc_id in range(101)]),
            str(tmp_path / "out"),
            2,
        ).count()
        == 101
    )
    for shard, count in enumerate([51, 50]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert len(files) > 1
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(count))


def test_sample_corpus_shards_are_balanced_and_complete(spark, city):
    texts = dict(
        collect_tuples(queries.read_corpus_table(spark, city).select("doc_id", "text"))
    )
    rows = queries.shard_assignment(spark, city).collect()
    assert Counter(row.shard for row in rows) == Counter(
        position % 8 for position in range(len(texts))
    )
    digests = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
