"""Test passage deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from beatledger.llm import queries, suffix_dedup
from beatledger.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_words,
)


def brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(r"(\S+)\s*", text or "", re.ASCII))
        words = [match[1] for match in matches]
        windows = [
            tuple(words[start : start + width])
            for start in range(len(matches) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        starts = [
            matches[position].start()
            for position in sorted(removed)
            if position - 1 not in removed
        ]
        ends = [
            matches[position].end()
            for position in sorted(removed)
            if position + 1 not in removed
        ]
        remaining_text = text and "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        yield doc_id, remaining_text, list(zip(starts, ends)), len(removed)


def test_removes_duplicates_of_at_least_fifty_words_and_keeps_first_occurrence(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (7, f"é1 {passage}\n{short_passage}"),
        (8, f"é2 {passage.replace(' ', '  ')}\nkept"),
        (9, f"other {short_passage} tail"),
    ]
    expected = [
        (*rows[0], [], 0),
        (8, "é2 kept", [(3, len(rows[1][1]) - 4)], 50),
        (*rows[2], [], 0),
    ]
    assert_same_rows(remove_repeated_passages(make_documents_df(spark, rows)), expected)


def test_edge_case_long_and_periodic_texts_match_brute_force(spark):
    long_text = generate_text(3, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 10, 5_000, 5_030),
        generate_text(4, 60) * 3,
        "a " + generate_text(4, 60) * 4,
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)), brute_force(rows, 50)
    )


@pytest.mark.parametrize(
    ("width", "seed_words", "block"), [(9, 2, 20_000), (9, 2, 15), (6, 6, 3)]
)
def test_finds_overlapping_duplicates_when_seed_groups_are_split(
    spark, monkeypatch, small_batches, width, seed_words, block
):
    monkeypatch.setattr(suffix_dedup, "BLOCK_SUFFIXES", block)
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 70))))
        for doc_id in range(-20, 60)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=width, seed_words=seed_words
    )
    assert_same_rows(result_df, brute_force(rows, width))


def test_null_and_duplicate_ids_and_column_name_collisions(spark):
    passage = generate_text(5, 60)
    other_passage = generate_text(6, 70)
    rows = [
        (None, passage),
        (4, passage),
        (4, passage),
        (5, passage),
        (5, other_passage),
    ]
    input_df = make_documents_df(spark, rows).withColumns(
        {"_side": lit(1), "doc": lit(None), "removed_words": lit("old")}
    )
    result_df = remove_repeated_passages(input_df).select(
        "doc_id", "text", "_side", "removed_words"
    )
    assert_same_rows(
        result_df,
        [
            (None, "", 1, 60),
            (4, passage, 1, 0),
            (4, passage, 1, 0),
            (5, "", 1, 60),
            (5, other_passage, 1, 0),
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, city):
    rows = collect_tuples(
        queries.read_corpus_table(spark, city).select("doc_id", "text")
    )
    result_df = queries.without_repeated_passages(spark, city).select(
        "doc_id", "text", "removed_spans", "removed_words"
    )
    assert_same_rows(result_df, brute_force(rows, 50))
