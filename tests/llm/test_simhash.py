"""Test SimHash fingerprints against a reference implementation, and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from beatledger.llm import queries, simhash
from beatledger.sources.tables import create_local_df
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents_df,
    generate_text,
    replace_words,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[start : start + 3]), 42):064b}"
        for start in shingle_starts
    ]
    return sum(
        1 << 63 - position
        for position, column in enumerate(zip(*hash_bits))
        if 2 * column.count("1") > len(hash_bits)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component_ids = connected_components(
        fingerprints,
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 3,
    )
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 90_000)
    variants = [
        replace_words(generate_text(2, 200), position) for position in range(30)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TWO words",
                long_text,
                replace_words(long_text, 5),
                *variants,
            ]
        )
    )
    actual = collect_tuples(
        simhash.near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert sorted(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == brute_force(rows)


@pytest.mark.parametrize(
    ("max_distance", "cell_load"),
    [(0, 10**6), (1, 10**6), (2, 10**6), (3, 10**6), (4, 10**6), (3, 2_000)],
)
def test_fingerprint_link_components_match_brute_force(
    spark, monkeypatch, small_batches, max_distance, cell_load
):
    monkeypatch.setattr(simhash, "CELL_LOAD", cell_load)
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = set(
        collect_tuples(simhash.fingerprint_links(fingerprints_df, max_distance))
    )
    actual = connected_components(
        fingerprints,
        lambda left, right: (left, right) in edges or (right, left) in edges,
    )
    assert actual == connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= max_distance
    )


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_text(3, 40)
    text_b = generate_text(4, 40)
    text_c = generate_text(5, 40)
    corpus_df = make_documents_df(
        spark,
        [
            (None, text_a),
            (5, text_a),
            (5, text_a),
            (5, text_b),
            (None, text_c),
            (7, None),
            (8, ""),
        ],
    )
    groups_df = simhash.near_duplicate_groups(corpus_df).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(None, 5), (5, 5), (5, 5), (5, 5), (None, None), (7, 7), (8, 7)]
    )
    deduplicated_df = simhash.drop_near_duplicates(
        corpus_df.withColumns(
            {"fingerprint": lit("mine"), "_side": lit(1), "doc": lit(2)}
        )
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, "mine", 1, 2)
            for row in [(5, text_a), (5, text_b), (None, text_c), (7, None)]
        ],
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, city):
    expected = brute_force(
        collect_tuples(queries.read_corpus_table(spark, city).select("doc_id", "text"))
    )
    assert_same_rows(
        queries.near_duplicates(spark, city),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )
