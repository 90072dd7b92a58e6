"""Test URL rules, host segmentation and the naive Bayes classifier. All URLs are synthetic."""

from __future__ import annotations

import math
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit, when

from beatledger.llm import queries
from beatledger.llm.url_filter import (
    NaiveBayes,
    classify_urls,
    segment_hosts,
    viterbi_split,
)
from beatledger.sources.tables import create_local_df
from tests.comparing import assert_same_rows, collect_tuples

WORD_COUNTS = {
    "best": 900,
    "be": 5_000,
    "bonus": 50,
    "on": 9_000,
    "us": 4_000,
    "garden": 300,
    "den": 20,
    "news": 700,
    "lucky": 40,
}


@pytest.fixture
def lexicon(spark):
    return create_local_df(spark, WORD_COUNTS.items(), "word string, count bigint")


def make_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("name", ["bestbonus", "beonus", "gardenden", "xqnewsz", "q"])
def test_viterbi_finds_most_probable_segmentation(name):
    def compute_probability(words):
        return math.prod(
            WORD_COUNTS.get(word, 10.0 ** -len(word)) / 1e5 for word in words
        )

    segmentations = (
        [
            0,
            *(position + 1 for position, is_split in enumerate(split_mask) if is_split),
            len(name),
        ]
        for split_mask in product([0, 1], repeat=len(name) - 1)
    )
    max_probability = max(
        compute_probability(name[start:end] for start, end in pairwise(bounds))
        for bounds in segmentations
    )
    words = viterbi_split(name, WORD_COUNTS, 1e5)
    assert "".join(words) == name
    assert math.log(compute_probability(words)) == pytest.approx(
        math.log(max_probability)
    )


def test_segments_hosts_into_words(spark, lexicon):
    expected = [
        ("bestcasinobonus.test", ["best", "casino", "bonus", "test"]),
        ("24garden-news", ["garden", "news"]),
    ]
    hosts_df = create_local_df(spark, [row[:1] for row in expected * 2], "host string")
    assert_same_rows(segment_hosts(hosts_df, lexicon, ["casino"]), expected)


def test_naive_bayes_matches_manual_calculation(spark):
    rows = [(1, ["a", "a", "b"], True), (2, ["b"], False), (3, ["c"], False)]
    model = NaiveBayes.train(
        create_local_df(spark, rows, "key int, tokens array<string>, blocked boolean")
    )
    odds = (2 / 3) * ((3 / 6) / (1 / 5)) ** 2 * ((1 / 6) / (2 / 5))
    input_df = create_local_df(
        spark,
        [(1, ["a", "a", "c", "unknown"]), (2, [])],
        "key int, tokens array<string>",
    )
    assert dict(collect_tuples(model.score(input_df))) == pytest.approx(
        {1: odds / (1 + odds), 2: 0.4}
    )


def test_rule_matching_and_edge_case_urls(spark, lexicon, small_batches):
    expected = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://casino.com/fr/://y", "casino.com", "/fr/://y", "com/fr/", "allow"),
        ("://com/de/\nmore", "com", "/de/\nmore", "com/de/", "block"),
        ("http://Éx.org?to=/a", "Éx.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("http://" + "news" * 2_000, "news" * 2_000, "", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    input_df = make_urls_df(spark, [row[0] for row in expected]).withColumns(
        {"host": lit(1), "_side": lit(2), "key": lit(3)}
    )
    classified_df = classify_urls(input_df, lexicon, queries.URL_RULES)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    result_df = classified_df.select(
        "url", "host", "path", "rule", rule_verdict, "_side", "key"
    )
    assert_same_rows(result_df, [(*row, 2, 3) for row in expected])
    for row in classified_df.filter("rule IS NULL").collect():
        assert row.verdict == ("block" if row.block_probability > 0.9 else "allow")


def test_learns_words_that_cooccur_with_blocklist_words(spark, lexicon):
    blocked_urls = [f"http://luckycasinobonus{index}.test/" for index in range(40)]
    allowed_urls = [f"http://bestgardennews{index}.test/" for index in range(60)]
    unlisted_verdicts = {
        "http://luckybonus.test/": "block",
        "http://gardenbest.test/": "allow",
    }
    verdicts = dict(
        collect_tuples(
            classify_urls(
                make_urls_df(spark, [*blocked_urls, *allowed_urls, *unlisted_verdicts]),
                lexicon,
            ).select("url", "verdict")
        )
    )
    assert (
        verdicts
        == dict.fromkeys(blocked_urls, "block")
        | dict.fromkeys(allowed_urls, "allow")
        | unlisted_verdicts
    )


def test_empty_input_and_empty_lexicon(spark, lexicon):
    assert classify_urls(make_urls_df(spark, []), lexicon.limit(0)).collect() == []


def test_sample_urls_without_matching_rule_are_blocked_only_on_suspicious_hosts(
    spark, city
):
    unmatched_rows = queries.url_verdicts(spark, city).filter("rule IS NULL").collect()
    assert sum(
        (row.verdict == "block") == ("-" in row.host) for row in unmatched_rows
    ) >= 0.97 * len(unmatched_rows)
    assert all("-" in row.host for row in unmatched_rows if row.verdict == "block")
