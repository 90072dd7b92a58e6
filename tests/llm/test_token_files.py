"""Test writing token files and reading them back with Spark and NumPy."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from beatledger.llm import queries
from beatledger.llm.token_files import TokenPart, read_token_files, write_token_files
from beatledger.llm.tokens import unpack_id_array
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    encode_whole_text,
)


def reference_token_layout(rows, tokenizer):
    id_lists = [[*encode_whole_text(tokenizer, text), 1] for _, text in rows]
    start_offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, start_offsets, id_lists)
    ]


def test_edge_case_rows_round_trip(spark, word_tokenizer, small_batches, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, 5) for seed in range(200)),
    ]
    rows = [(None, "first"), *enumerate(texts, -9), (2**62, "copy"), (2**62, "copy")]
    output_dir = tmp_path / "with space"
    input_df = make_documents_df(spark, rows).withColumns(
        {"ids": lit(0), "part": lit(None)}
    )
    manifest = (
        write_token_files(input_df, str(output_dir), word_tokenizer, end_id=1, parts=3)
        .orderBy("part")
        .collect()
    )
    (output_dir / "part-000000-of-a-lost-task.tokens").write_bytes(
        b"made up for the test"
    )
    expected = reference_token_layout(rows, word_tokenizer)
    assert_same_rows(
        read_token_files(spark, str(output_dir)).withColumn(
            "ids", unpack_id_array("ids", 4)
        ),
        expected,
    )

    assert len(manifest) == 3
    all_token_ids = np.concatenate(
        [np.memmap(output_dir / f"{part.name}.tokens", "<u2", "r") for part in manifest]
    )
    start_offsets = np.concatenate(
        [
            part.base + np.fromfile(output_dir / f"{part.name}.offsets", "<u8")[:-1]
            for part in manifest
        ]
    )
    assert all_token_ids.tolist() == [token for *_, ids in expected for token in ids]
    assert start_offsets.tolist() == [start for _, start, *_ in expected]
    assert (
        TokenPart(output_dir.as_uri(), manifest[0].name, 2).ids(5, 6).tolist()
        == expected[5][-1]
    )


def test_rejects_overwrite_and_detects_corruption(spark, word_tokenizer, tmp_path):
    corpus_df = make_documents_df(spark, [(1, "some words")])
    part_name = (
        write_token_files(corpus_df, str(tmp_path), word_tokenizer, end_id=1)
        .first()
        .name
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(corpus_df, str(tmp_path), word_tokenizer, end_id=1)
    (tmp_path / f"{part_name}.tokens").write_bytes(b"\0\0")
    with pytest.raises(OSError, match="do not agree"):
        TokenPart(tmp_path.as_uri(), part_name, 2)


def test_empty_input(spark, word_tokenizer, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), word_tokenizer, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_layout(spark, city, word_tokenizer):
    rows = sorted(
        collect_tuples(queries.read_corpus_table(spark, city).select("doc_id", "text"))
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_token_layout(rows, word_tokenizer)
    ]
    assert_same_rows(queries.token_file_index(spark, city), expected)
