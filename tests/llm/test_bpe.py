"""Test per-word BPE encoding and decoding against the tokenizer applied to whole texts."""

from __future__ import annotations

import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from beatledger.llm import bpe, queries, tokens
from beatledger.sources.tables import create_local_df
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    jumbled,
    generate_text,
    encode_whole_text,
)


@cache
def encoder(name):
    return tokens.WordEncoder(Path(tokens.tokenizer_file(name)).read_text("utf-8"))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_memoized_encoder_matches_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=1)
    expected = [
        encoder(name).tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_full_cache_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 500)
    small_cache_encoder = encoder(queries.BYTE_TOKENIZER)
    for text in (generate_text(1, 400), generate_text(2, 400), generate_text(1, 400)):
        assert (
            small_cache_encoder.encode(pa.array([text]))[0].tolist()
            == small_cache_encoder.tokenizer.encode(text).ids
        )


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(tokens.tokenizer_file(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="word by word"):
        tokens.SharedTokenizer.load(spark, str(tmp_path / "prefixing.json"))


@pytest.mark.parametrize("frequent_bytes", [bpe.FREQUENT_BYTES, 5_000, 0])
def test_round_trip_is_independent_of_broadcast_size(
    spark, byte_tokenizer, small_batches, frequent_bytes
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(3, 20_000), *map(jumbled, range(400))]
        ),
        (None, "a b"),
        (1, "c d"),
        (1, "c d"),
    ]
    input_df = make_documents_df(spark, rows).withColumns(
        {"ids": lit("old"), "part": lit(7), "a.b": lit("dot")}
    )
    encoded_df = bpe.encode(input_df, byte_tokenizer, frequent_bytes=frequent_bytes)
    decoded_df = bpe.decode(encoded_df.withColumn("key", col("ids")), byte_tokenizer)
    assert decoded_df.columns == ["doc_id", "part", "a.b", "key", "text"]
    assert_same_rows(
        decoded_df,
        [
            (doc_id, 7, "dot", encode_whole_text(byte_tokenizer, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decodes_arbitrary_token_ids(spark, byte_tokenizer):
    reference_tokenizer = Tokenizer.from_file(
        tokens.tokenizer_file(queries.BYTE_TOKENIZER)
    )
    id_lists = [
        [],
        [50256, 99_999, 13],
        reference_tokenizer.encode("你好🙂").ids[1:-1],
        list(range(256)),
        list(range(255, -1, -1)),
    ]
    expected = [
        *map(
            lambda ids: reference_tokenizer.decode(ids, skip_special_tokens=False),
            id_lists,
        ),
        "",
        ".",
    ]
    input_df = create_local_df(
        spark, enumerate([*id_lists, None, [None, 13]]), "doc_id int, ids array<int>"
    )
    assert_same_rows(bpe.decode(input_df, byte_tokenizer), enumerate(expected))


def test_empty_input(spark, byte_tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), byte_tokenizer), byte_tokenizer
        ).collect()
        == []
    )


def test_sample_corpus_round_trip(spark, city, byte_tokenizer):
    def build_expected_row(doc_id, text):
        ids = encode_whole_text(byte_tokenizer, text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    rows = collect_tuples(
        queries.read_corpus_table(spark, city).select("doc_id", "text")
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, city), [build_expected_row(*row) for row in rows]
    )
