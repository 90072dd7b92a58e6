"""BPE encoding and decoding using lookup tables of distinct corpus words and token pieces.

Spark splits the texts into words, and each distinct word is tokenized once. The most frequent words, up to a
size limit, are looked up with a broadcast join, which also keeps hot keys out of the shuffle. The few remaining
occurrences of rare words use a shuffle join and are joined back as one array per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructType
from tokenizers import decoders

from beatledger.functions import exact_column, evaluate_once
from beatledger.llm import arrays
from beatledger.llm.batches import (
    Batches,
    map_batches,
    align_batches_to_groups,
    apply_text_udf,
)
from beatledger.llm.documents import (
    IDENTITY_COLUMNS,
    join_as_struct,
    select_identity_and_text,
    identity_columns,
)
from beatledger.llm.tokens import PUNCTUATION, SharedTokenizer
from beatledger.scratch import materialize_parquet
from beatledger.sources.folders import temporary_table

# Memory budget for the broadcast table of frequent words.
FREQUENT_BYTES = 64 << 20

# Matches a word with its leading whitespace (excluding punctuation after a run of letters), or trailing whitespace.
WORD_PATTERN = rf"(?U) ?\p{{L}}++(?=[ {PUNCTUATION}])|\s*+\S++|\s++"

# Per-entry overhead of a broadcast hash table, excluding the word (stored twice) and its token ids.
_ENTRY_BYTES = 96

# Consecutive array positions handled per row during the join, to reduce the per-row cost of passing data to Python.
_LANES = 8

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _words() -> Column:
    return regexp_extract_all(make_valid_utf8("text"), lit(WORD_PATTERN), 0)


def build_word_table(documents: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each distinct ``word`` in the documents with its ``count`` and packed token ids (``part``)."""
    word_counts = (
        documents.select(explode(_words()).alias("word")).groupBy("word").count()
    )
    token_ids = apply_text_udf(
        lambda words: tokenizer.encoder.encode_words(words), "binary", "word"
    )
    return word_counts.withColumn("part", token_ids)


def _rare_count_threshold(words_df: DataFrame, frequent_bytes: int) -> int:
    """Return a count threshold such that all words above it fit in ``frequent_bytes``, or 0 if the whole table fits."""
    entry_size = (
        2 * octet_length("word").cast("bigint") + octet_length("part") + _ENTRY_BYTES
    )
    buckets = (
        words_df.groupBy(floor(8 * log2("count")))
        .agg(F.max("count"), F.sum(entry_size))
        .collect()
    )
    for _, max_count, bucket_bytes in sorted(buckets, reverse=True):
        frequent_bytes -= bucket_bytes
        if frequent_bytes < 0:
            return max_count
    return 0


def _encode_rare_words(
    documents: DataFrame, frequent_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Return the sorted ``positions`` and token ids (``parts``) of rare words for each document that has any."""
    positions_df = select_identity_and_text(documents).select(
        *IDENTITY_COLUMNS, posexplode(_words()).alias("position", "word")
    )
    matched_df = positions_df.join(
        broadcast(frequent_df.select("word")), "word", "left_anti"
    ).join(rare_df, "word")
    grouped_df = matched_df.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_list(struct("position", "part"))).alias("rare")
    )
    return materialize_parquet(
        grouped_df.select(
            *IDENTITY_COLUMNS,
            col("rare.position").alias("positions"),
            col("rare.part").alias("parts"),
        )
    )


def _by_position(positions: Column, parts: Column) -> Column:
    """Build a dense array with each part at its position and null elsewhere.

    Duplicate rows produce repeated positions; only the first occurrence of each is used.
    """

    def pad_to_position(part: Column, index: Column) -> Column:
        delta = get(positions, index) - coalesce(get(positions, index - 1), lit(-1))
        return concat(
            array_repeat(lit(None).cast("binary"), delta - 1),
            array_repeat(part, least(delta, lit(1))),
        )

    return flatten(transform(parts, pad_to_position))


def _concatenate(
    batches: Batches, build: Callable[[np.ndarray, np.ndarray], pa.Array]
) -> Batches:
    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["position"].to_numpy() == 0)

    for batch in align_batches_to_groups(batches, find_group_starts):
        data, offsets = arrays.flatten_bytes(batch["part"])
        concatenated = build(
            data, offsets[np.append(find_group_starts(batch), len(batch))]
        )
        passthrough = batch.take(find_group_starts(batch)).drop_columns(
            ["position", "part"]
        )
        yield pa.record_batch(
            [*passthrough.columns, concatenated],
            names=[*passthrough.column_names, "whole"],
        )


def _lookup_and_concat(
    df: DataFrame,
    keys: Column,
    lookup_df: DataFrame,
    fallback: Column,
    passthrough_cols: Sequence[str],
    build: Callable[[np.ndarray, np.ndarray], pa.Array],
    result_type: DataType,
) -> DataFrame:
    """Look up each element of ``keys`` in a small (key, part) table and concatenate the parts in order.

    Unmatched keys use the part at the same position in ``fallback``. A broadcast join keeps each row's elements
    contiguous and ordered, so regrouping them needs no shuffle. The result contains ``passthrough_cols`` followed
    by the output of ``build`` on the concatenated bytes, all under temporary column names.
    """
    temp_names = [f"carried_{index}" for index in range(len(passthrough_cols))]
    fields = (
        exact_column(column).alias(name)
        for column, name in zip(passthrough_cols, temp_names)
    )
    input_df = df.select(
        evaluate_once(
            struct(keys.alias("keys"), fallback.alias("spare"), *fields)
        ).alias("row")
    ).select("row.*")
    last_index = greatest(size("keys") - 1, lit(0))
    joined_df = input_df.withColumn(
        "position", explode(sequence(lit(0), last_index, lit(_LANES)))
    )
    parts = []
    for lane in range(_LANES):
        position = col("position") + lane
        key_col = f"key_{lane}"
        part_col = f"part_{lane}"
        joined_df = joined_df.join(
            broadcast(lookup_df.toDF(key_col, part_col)),
            get("keys", position) == col(key_col),
            "left",
        )
        parts.append(coalesce(part_col, get("spare", position), lit(b"")))
    first_row_cols = (
        when(col("position") == 0, col(name)).alias(name) for name in temp_names
    )
    joined_df = joined_df.select(
        "position", concat(*parts).alias("part"), *first_row_cols
    )
    schema = StructType([joined_df.schema[name] for name in temp_names]).add(
        "whole", result_type
    )
    return map_batches(joined_df, partial(_concatenate, build=build), schema)


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.lower() not in ("text", "ids")]


def encode(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    *,
    frequent_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with an ``array<int>`` column named ``ids``.

    The ids match the tokenizer's output for the full text without added special tokens. Null and empty texts
    produce no ids. ``frequent_bytes`` affects only the query plan. Rows with null or duplicate document ids are
    encoded normally. An existing ``ids`` column is overwritten, and empty input produces empty output.
    """
    df = documents
    fallback = lit(None).cast("array<binary>")
    with temporary_table(build_word_table(documents, tokenizer)) as words_df:
        rare_threshold = _rare_count_threshold(words_df, frequent_bytes)
        frequent_df = materialize_parquet(
            words_df.filter(col("count") > rare_threshold).select("word", "part")
        )
        if rare_threshold:
            rare_df = words_df.filter(col("count") <= rare_threshold).select(
                "word", "part"
            )
            df, struct_col = join_as_struct(
                documents,
                _encode_rare_words(documents, frequent_df, rare_df),
                identity_columns(),
            )
            fallback = _by_position(
                col(struct_col)["positions"], col(struct_col)["parts"]
            )

    def build_id_lists(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return arrays.list_array(
            data.view(f"<u{tokenizer.id_bytes}").astype(np.int32),
            offsets // tokenizer.id_bytes,
        )

    passthrough_cols = _passthrough_columns(documents)
    return _lookup_and_concat(
        df,
        _words(),
        frequent_df,
        fallback,
        passthrough_cols,
        build_id_lists,
        ArrayType(IntegerType()),
    ).toDF(*passthrough_cols, "ids")


def _piece_table(tokenizer: SharedTokenizer) -> pa.Table:
    """Build a lookup table mapping each token id to its bytes."""
    hf_tokenizer = tokenizer.encoder.tokenizer
    if not isinstance(hf_tokenizer.decoder, decoders.ByteLevel):
        raise ValueError("Only the ids of a byte-level tokenizer can be decoded.")
    remapped_bytes = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    vocabulary = hf_tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def decode(encoded_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Decode each row, replacing ``ids`` with ``text``. Special tokens are included in the output.

    Null and empty arrays decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. An existing ``text`` column is overwritten, and empty input produces empty output.
    """
    pieces_df = encoded_df.sparkSession.createDataFrame(_piece_table(tokenizer))
    passthrough_cols = _passthrough_columns(encoded_df)
    null_fallback = lit(None).cast("array<binary>")
    decoded_df = _lookup_and_concat(
        encoded_df,
        col("ids"),
        pieces_df,
        null_fallback,
        passthrough_cols,
        arrays.binary_array,
        BinaryType(),
    )
    return decoded_df.withColumn(
        "whole", make_valid_utf8(col("whole").cast("string"))
    ).toDF(*passthrough_cols, "text")
