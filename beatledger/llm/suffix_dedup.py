"""Cross-document passage deduplication using a sparse suffix array.

A *window* is ``min_words`` consecutive words. Each window selects its minimiser: the position where the next
``seed_words`` words (the *seed*) have the smallest hash. Equal windows select the same position, so sorting only
the suffixes at minimisers, about one in eighteen by default, finds every duplicate.

1. Key suffixes by their seed hash and drop those whose seed occurs only once.
2. Join the remaining suffixes to the words of the windows that selected them, and shuffle by seed.
3. In each task, sort the suffixes and compare neighbours word by word to extend matches to the right.
   Repeat on the reversed prefixes to extend them to the left. Together these identify equal windows.
4. Split seeds that are too frequent for one task into several blocks. Each block emits a hash for only the
   first occurrence of each window, and the earliest occurrence across blocks is kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    rank,
    regexp_extract_all,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beatledger.functions import evaluate_once
from beatledger.llm import arrays
from beatledger.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_groups,
    apply_text_udf,
    text_slices,
)
from beatledger.llm.documents import (
    IDENTITY_COLUMNS,
    join_as_struct,
    select_identity_and_text,
    identity_columns,
)
from beatledger.llm.words import WORD_PATTERN, Words
from beatledger.operators.joins import broadcast_or_salted_join
from beatledger.scratch import materialize_parquet

# Approximate number of suffixes per sort block for a single seed.
BLOCK_SUFFIXES = 20_000

# Positions are zero-based word indices. ``position`` is the minimiser of the windows starting at ``first`` to ``last``.
_SUFFIX_SCHEMA = (
    "doc bigint, digest bigint, seed bigint, position int, first int, last int"
)

# Windows found in an earlier document or, if ``window_hash`` is set, a window that may also occur in other blocks.
_MATCH_SCHEMA = (
    "doc bigint, digest bigint, first bigint, last bigint, window_hash bigint"
)

_CUT_SCHEMA = "struct<text: string, spans: array<struct<start: bigint, end: bigint>>, words: bigint>"


def _minimiser_suffixes(batches: Batches, min_words: int, seed_words: int) -> Batches:
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            words = Words(batch["text"][row_slice])
            text_indices, window_starts, hashes = words.windows(min_words)
            # Deduplicate windows within each text; otherwise a periodic text would select every position.
            unique_indices = arrays.first_occurrence_indices(arrays.factorize(hashes))
            text_indices = text_indices[unique_indices]
            window_starts = window_starts[unique_indices]
            seed_hashes = arrays.window_hashes(words.hashes, seed_words)
            sort_keys = seed_hashes >> 32 << 32 | np.arange(
                len(seed_hashes), dtype=np.uint64
            )
            minimisers = arrays.sliding_reduce(
                sort_keys, min_words - seed_words + 1, np.minimum
            )[window_starts].astype(np.int32)
            run_first = np.flatnonzero(np.diff(minimisers, prepend=-1))
            run_last = np.flatnonzero(np.diff(minimisers, append=-1))
            positions = (
                np.stack(
                    [
                        minimisers[run_first],
                        window_starts[run_first],
                        window_starts[run_last],
                    ]
                )
                - words.offsets[text_indices[run_first]]
            )
            doc_keys = (
                batch[row_slice].select(IDENTITY_COLUMNS).take(text_indices[run_first])
            )
            yield pa.record_batch(
                [
                    *doc_keys.columns,
                    seed_hashes[minimisers[run_first]].view(np.int64),
                    *positions.astype(np.int32),
                ],
                names=[*IDENTITY_COLUMNS, "seed", "position", "first", "last"],
            )


def _shared_suffixes(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return the suffixes whose seed occurs more than once, each with its ``block`` and surrounding words."""
    select_suffixes = partial(
        _minimiser_suffixes, min_words=min_words, seed_words=seed_words
    )
    suffixes = materialize_parquet(map_batches(texts, select_suffixes, _SUFFIX_SCHEMA))
    shared_seeds_df = materialize_parquet(
        suffixes.groupBy("seed").count().filter("count > 1")
    )
    num_blocks = ceil(col("count") / BLOCK_SUFFIXES)
    block_key = xxhash64(
        "seed",
        pmod(xxhash64(*IDENTITY_COLUMNS, "position", spark_partition_id()), num_blocks),
    )
    suffix_struct = struct(
        block_key.alias("block"),
        (num_blocks > 1).alias("divided"),
        "position",
        "first",
        "last",
    )
    candidates_df = broadcast_or_salted_join(
        suffixes, shared_seeds_df, ["seed"]
    ).select(*IDENTITY_COLUMNS, suffix_struct.alias("suffix"))
    candidates_df = materialize_parquet(
        candidates_df.groupBy(*IDENTITY_COLUMNS).agg(
            collect_set("suffix").alias("suffixes")
        )
    )

    words = evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias(
        "words"
    )
    context_words = F.slice(
        "words", col("first") + 1, col("last") - col("first") + min_words
    )
    joined_df = texts.join(candidates_df, list(IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS, "suffixes", words
    )
    return joined_df.select(*IDENTITY_COLUMNS, "words", inline("suffixes")).withColumn(
        "words", array_join(context_words, " ")
    )


class _SortedRows:
    """Lexicographic ranks and the longest common prefix (LCP) array for rows of word ids."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.view(f"V{rows[0].nbytes}").ravel())
        self._rank = np.argsort(order)
        self._common = np.logical_and.accumulate(
            rows[order[1:]] == rows[order[:-1]], axis=1
        ).sum(axis=1)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per row, shared by rows with the same first ``prefix_length`` words."""
        return arrays.lengths_to_offsets(self._common < prefix_length)[self._rank]


def _match_windows(
    suffixes: pa.RecordBatch, min_words: int, seed_words: int
) -> Batches:
    """Sort complete blocks of suffixes and find the windows that also occur in an earlier document in the block."""
    suffixes = suffixes.sort_by([(name, "ascending") for name in IDENTITY_COLUMNS])
    doc, digest, position, first, last = (
        suffixes[name].to_numpy()
        for name in (*IDENTITY_COLUMNS, "position", "first", "last")
    )
    doc_indices = arrays.lengths_to_offsets(
        (np.diff(doc) != 0) | (np.diff(digest) != 0)
    )
    words = Words(suffixes["words"])
    word_ids = np.pad(arrays.factorize(arrays.binary_array(*words.spaced)), min_words)
    suffix_starts = words.offsets[:-1] + position - first

    # Rows can overrun into the words of other suffixes, but a suffix's own windows never extend that far.
    num_shifts = min_words - seed_words + 1
    sliding_windows = np.lib.stride_tricks.sliding_window_view(word_ids, min_words)
    sorted_suffixes = _SortedRows(sliding_windows[suffix_starts + min_words])
    sorted_prefixes = _SortedRows(
        np.ascontiguousarray(sliding_windows[suffix_starts][:, ::-1][:, :num_shifts])
    )

    # Column ``shift`` corresponds to the window that starts ``shift`` words before the suffix.
    is_duplicate, is_first_occurrence = np.zeros((2, len(suffixes), num_shifts), bool)
    for shift in range(num_shifts):
        rows = np.flatnonzero((first <= position - shift) & (position - shift <= last))
        window_keys = sorted_suffixes.classes(min_words - shift) * len(
            suffixes
        ) + sorted_prefixes.classes(shift)
        codes = arrays.factorize(window_keys[rows])
        first_rows = rows[arrays.first_occurrence_indices(codes)]
        is_duplicate[rows, shift] = doc_indices[rows] != doc_indices[first_rows[codes]]
        is_first_occurrence[first_rows, shift] = True

    def build_match_batch(
        rows: np.ndarray, min_shift: np.ndarray, max_shift: np.ndarray, hashes
    ) -> pa.RecordBatch:
        columns = [
            doc[rows],
            digest[rows],
            position[rows] - max_shift,
            position[rows] - min_shift,
            hashes,
        ]
        return pa.record_batch(
            columns, names=[*IDENTITY_COLUMNS, "first", "last", "window_hash"]
        )

    rows, run_bounds = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    yield build_match_batch(
        rows[0::2],
        run_bounds[0::2],
        run_bounds[1::2] - 1,
        pa.nulls(len(rows) // 2, pa.int64()),
    )
    rows, shift = np.nonzero(
        is_first_occurrence
        & suffixes["divided"].to_numpy(zero_copy_only=False)[:, None]
    )
    if len(rows):
        yield build_match_batch(
            rows,
            shift,
            shift,
            arrays.window_hashes(words.hashes, min_words)[
                suffix_starts[rows] - shift
            ].view(np.int64),
        )


def _repeated_windows(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return ``windows`` for each affected document: the ranges of its windows that occur in an earlier document."""
    find_matches = partial(_match_windows, min_words=min_words, seed_words=seed_words)
    matches_df = materialize_parquet(
        map_groups(
            _shared_suffixes(texts, min_words, seed_words),
            "block",
            find_matches,
            _MATCH_SCHEMA,
        )
    )
    # Each ``window_hash`` partition has at most one row per block of its seed.
    occurrence_rank = rank().over(
        Window.partitionBy("window_hash").orderBy(*IDENTITY_COLUMNS)
    )
    cross_block_df = (
        matches_df.filter("window_hash IS NOT NULL")
        .withColumn("turn", occurrence_rank)
        .filter("turn > 1")
        .drop("turn")
    )
    duplicates_df = matches_df.filter("window_hash IS NULL").union(cross_block_df)
    return materialize_parquet(
        duplicates_df.groupBy(*IDENTITY_COLUMNS).agg(
            collect_set(struct("first", "last")).alias("windows")
        )
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the indices in ``range(size)`` covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_windows(
    texts: pa.Array, windows: pa.ListArray, min_words: int
) -> pa.StructArray:
    """Remove the words covered by the given windows and by their duplicates within the same text."""
    words = Words(texts)
    num_words = len(words.starts)
    base_offsets = np.repeat(
        words.offsets[:-1], windows.value_lengths().fill_null(0).to_numpy()
    )
    first, last = (
        base_offsets + field.to_numpy() for field in windows.flatten().flatten()
    )
    _, window_starts, hashes = words.windows(min_words)
    codes = arrays.factorize(hashes)
    window_starts = window_starts[
        np.bincount(codes, _coverage_mask(first, last + 1, num_words)[window_starts])[
            codes
        ]
        > 0
    ]

    removed_indices = np.flatnonzero(
        _coverage_mask(window_starts, window_starts + min_words, num_words)
    )
    text_indices = arrays.list_parent_indices(words.counts)[removed_indices]
    is_span_start = np.diff(removed_indices + text_indices, prepend=-2) > 1
    is_span_end = np.roll(is_span_start, -1)
    span_text_indices = text_indices[is_span_start]
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[removed_indices[is_span_start]]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices[is_span_end] + 1],
        text_ends[span_text_indices],
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        text_ends
    ] = False
    span_offsets = arrays.lengths_to_offsets(
        np.bincount(span_text_indices, minlength=len(texts))
    )
    output_offsets = (
        words.text_bounds
        - np.arange(len(texts) + 1)
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    char_starts, char_ends, text_char_starts = words.characters_before(
        np.stack([byte_starts, byte_ends, words.text_bounds[span_text_indices]])
    )
    fields = {
        "text": arrays.binary_array(words.data[keep_mask], output_offsets).view(
            pa.string()
        ),
        "spans": arrays.list_array(
            pa.StructArray.from_arrays(
                [char_starts - text_char_starts, char_ends - text_char_starts],
                ["start", "end"],
            ),
            span_offsets,
        ),
        "words": pa.array(np.bincount(text_indices, minlength=len(texts))),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def remove_repeated_passages(
    documents: DataFrame, *, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and are removed along with their trailing
    whitespace. Adds ``removed_spans`` (the half-open code point ranges removed) and ``removed_words``.
    ``seed_words`` affects only performance.

    All rows are returned. Null, empty and short texts are unchanged, as are passages that repeat only within
    their own text. Null ids sort last and ties are broken by a hash of the text; duplicate rows count as one
    document and get the same result. Existing columns with an output column's name are overwritten.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words.")
    joined_df, struct_name = join_as_struct(
        documents,
        _repeated_windows(select_identity_and_text(documents), min_words, seed_words),
        identity_columns(),
    )
    struct_col = col(struct_name)
    affected_text = when(struct_col.isNotNull(), col("text"))
    removal_result = apply_text_udf(
        partial(_remove_windows, min_words=min_words),
        _CUT_SCHEMA,
        affected_text,
        struct_col["windows"],
    )
    output_columns = {
        "text": when(struct_col["words"] > 0, struct_col["text"]).otherwise(
            col("text")
        ),
        "removed_spans": struct_col["spans"],
        "removed_words": struct_col["words"],
    }
    return (
        joined_df.withColumn(struct_name, removal_result)
        .withColumns(output_columns)
        .drop(struct_name)
    )
