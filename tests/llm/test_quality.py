"""Test text statistics against a pure-Python reference, and the quality classifier against held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from beatledger.llm import queries
from beatledger.llm.logistic import platt_scaling, sigmoid
from beatledger.llm.quality import (
    COUNTS,
    NgramHasher,
    QualityModel,
    score_quality,
    train_quality_model,
)
from beatledger.llm.words import Words
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)

ZERO_WEIGHT_MODEL = QualityModel(NgramHasher(), np.zeros(1 << 18, np.float32), 0.0)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_and_base_rules(spark):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9),
        generate_text(1, 10),
        repeat_template.format(generate_text(2, 39)),
        repeat_template.format(generate_text(2, 40)),
        generate_text(3, 150_000),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    input_df = make_documents_df(spark, rows).withColumns(
        {"_verdict": lit(1), "n_words": lit("old")}
    )
    result_df = score_quality(input_df, ZERO_WEIGHT_MODEL).select(
        "doc_id", "_verdict", *COUNTS, "base_failed", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, 1, *reference_counts(text), not reference_counts(text)[-1])
            for doc_id, text in rows
        ],
    )


def test_scoring_and_training_use_same_features():
    words = Words(pa.array(EDGE_CASE_TEXTS))
    hasher = NgramHasher()
    weights = np.random.default_rng(0).normal(size=1 << hasher.bits)
    expected = [weights[indices] @ values for indices, values in hasher.features(words)]
    assert hasher.margins(words, weights) == pytest.approx(expected, abs=1e-5)
    unbatched_margins = [
        hasher.margins(Words(pa.array([text], pa.string())), weights)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert unbatched_margins == pytest.approx(expected, abs=1e-5)


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(len(margins)) < sigmoid(3 * margins - 1)).astype(int)
    assert platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)


def test_held_out_accuracy_and_calibration(spark, city):
    corpus_df = queries.read_corpus_table(spark, city)
    labels_df = queries.read_corpus_table(spark, city, "labels")
    model = train_quality_model(corpus_df, labels_df.where("doc_id % 2 = 0"))
    held_out_pdf = (
        score_quality(corpus_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() > 0.98
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.1
    assert (
        (held_out_pdf.quality_probability - held_out_pdf.quality) ** 2
    ).mean() < 0.01


@pytest.mark.parametrize(
    ("labels", "probability"),
    [([], 0.5), ([(0, 1), (0, 1), (1, 1), (2, None), (None, 0), (9, 0)], 0.75)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, probability):
    corpus_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(3)]
    )
    model = train_quality_model(
        corpus_df, spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    assert (
        collect_tuples(
            score_quality(corpus_df, model).select("quality_probability", "kept")
        )
        == [(pytest.approx(probability), True)] * 3
    )


def test_empty_input(spark, city):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(
        empty_df, queries.read_corpus_table(spark, city, "labels")
    )
    assert score_quality(empty_df, model).collect() == []


def test_sample_corpus_matches_reference_counts(spark, city):
    rows = collect_tuples(
        queries.read_corpus_table(spark, city).select("doc_id", "text")
    )
    result_df = queries.quality_verdicts(spark, city).select(
        "doc_id", *COUNTS, "base_failed"
    )
    assert_same_rows(
        result_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )
