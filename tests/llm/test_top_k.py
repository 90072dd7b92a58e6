"""Test threshold-based top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from beatledger.llm import queries, top_k
from tests.comparing import assert_same_rows


def run_search(spark, rows, k, **options):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).withColumn("vector", lit("old"))
    vectors_df = (
        top_k.quantize_embeddings(embeddings_df)
        .repartition(3, "vec_id")
        .withColumn("place", lit("old"))
    )
    return top_k.top_k_search(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k, **options
    )


def brute_force(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        ]
        if query_id % 2 == 0:
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


@pytest.mark.parametrize(
    ("slices", "block_bytes"), [(1, 10**6), (2, 15_000), (3, 10**6), (9, 10**6)]
)
def test_many_ties_and_negative_scores(
    spark, monkeypatch, small_batches, slices, block_bytes
):
    monkeypatch.setattr(top_k, "QUERY_BLOCK_BYTES", block_bytes)
    rng = random.Random(slices)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 2) / 256 for _ in range(7)] if vec_id % 3 else [0.004] * 7,
        )
        for vec_id in range(-50, 250)
    ]
    assert_same_rows(run_search(spark, rows, 5, slices=slices), brute_force(rows, 5))


def test_finds_best_match_not_ranked_first_in_any_dimension(spark):
    rows = [(0, [1.0, 1.0]), (1, [9.0, -9.0]), (3, [-9.0, 9.5]), (5, [2.0, 2.0])]
    vectors_df = top_k.quantize_embeddings(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    ).coalesce(1)
    assert_same_rows(
        top_k.top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 1),
        [(0, 1, 5, 4 * 256**2)],
    )


def test_handles_edge_case_vectors_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [4e6 + 0.01, -0.001]),
        (1, [4e6 + 0.02, 7.0]),
        (2, []),
        (3, [-1.0]),
        (4, [-0.5, 0.25, 3.0]),
    ]
    invalid_rows = [
        (6, None),
        (8, [None, 1.0]),
        (10, [math.nan]),
        (12, [-math.inf]),
        (14, [1e30]),
        (None, [1.0]),
        (3, [5.0]),
        (2, []),
    ]
    assert_same_rows(
        run_search(spark, valid_rows + invalid_rows, 5), brute_force(valid_rows, 5)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_search(spark, rows, 5).collect() == []


def test_sample_vectors_match_reference_sql(spark, city):
    with duckdb.connect() as connection:
        connection.read_parquet(str(city / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    result_df = queries.nearest_vectors(spark, city)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, expected)
