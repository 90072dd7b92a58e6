"""Quality filtering using count-based heuristics and a calibrated classifier over hashed n-grams.

Features are the relative frequencies of a text's word and character n-grams, hashed into a single feature
space. A logistic regression is fitted on a bounded sample of labelled documents, and Platt scaling on
held-out folds converts its margin to a probability. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from beatledger.llm import arrays
from beatledger.llm.batches import apply_text_udf
from beatledger.llm.documents import unique_column_name
from beatledger.llm.logistic import SparseRow, fit_calibrated, sigmoid
from beatledger.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

# Knuth's multiplier for hashing 32-bit values.
_MULTIPLIER = np.uint32(2654435761)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_index = arrays.list_parent_indices(lines.value_lengths().to_numpy())
    sorted_keys = np.sort(
        (text_index << 32 | arrays.factorize(lines.flatten()))[is_nonblank]
    )
    return np.bincount(
        sorted_keys[1:][np.diff(sorted_keys) == 0] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_index, window_starts, hashes = words.windows(REPEAT_WINDOW)
    codes = arrays.factorize(hashes)
    is_repeated = np.bincount(codes)[codes] > 1
    newly_covered = np.minimum(
        np.diff(window_starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        text_index[is_repeated], newly_covered, len(words.counts)
    ).astype(np.int64)


def _text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    word_bytes = np.diff(
        arrays.lengths_to_offsets(words.ends - words.starts)[words.offsets]
    )
    whitespace_bytes = np.diff(words.text_bounds) - word_bytes
    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.characters_before(words.text_bounds))
        - whitespace_bytes,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(_IS_SYMBOL.take(words.data)), words.text_bounds
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def base_failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of texts that are too short or too repetitive, regardless of classifier score."""
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word and character n-grams into ``2**bits`` features, preserving case and punctuation."""

    word_lengths: Sequence[int] = (1, 2)
    character_lengths: Sequence[int] = (2, 3)
    bits: int = 18

    def _families(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the feature indices, per-text start offsets and per-text counts for each n-gram type."""
        for length in self.word_lengths:
            indices = arrays.window_hashes(words.hashes, length) >> 64 - self.bits
            yield indices.view(np.int64), words.offsets[:-1], words.window_counts(
                length
            )
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        bounds = words.characters_before(words.text_bounds)
        for length in self.character_lengths:
            hashes = arrays.sliding_reduce(
                code_points, length, lambda left, right: left * _MULTIPLIER ^ right
            )
            yield hashes * _MULTIPLIER >> 32 - self.bits, bounds[:-1], np.maximum(
                np.diff(bounds) - length + 1, 0
            )

    def features(self, words: Words) -> list[SparseRow]:
        """Return a sparse feature vector per text, with values summing to 1 for each n-gram type present."""
        families = list(self._families(words))
        rows = []
        for text_index in range(len(words.counts)):
            ngrams = [
                indices[starts[text_index] :][: counts[text_index]]
                for indices, starts, counts in families
            ]
            indices, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
            frequencies = np.concatenate(
                [np.full(len(family), 1 / max(len(family), 1)) for family in ngrams]
            )
            rows.append(
                (
                    indices.astype(np.int32),
                    np.bincount(inverse, frequencies).astype(np.float32),
                )
            )
        return rows

    def margins(self, words: Words, weights: np.ndarray) -> np.ndarray:
        """Compute the dot products of :meth:`features` and ``weights`` without materializing the feature vectors."""
        margins = np.zeros(len(words.counts))
        for indices, starts, counts in self._families(words):
            has_ngrams = counts > 0
            bounds = np.column_stack([starts, starts + counts])[has_ngrams].ravel()
            margins[has_ngrams] += (
                np.add.reduceat(np.pad(weights.take(indices), (0, 1)), bounds)[::2]
                / counts[has_ngrams]
            )
        return margins


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier: the probability that a text is good is ``sigmoid(bias + weights @ features)``."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4_000,
    hasher: NgramHasher = NgramHasher(),
    thresholds: Thresholds = Thresholds(),
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other labels and null ids are ignored. Rows
    are deduplicated by id, keeping the minimum label and text. Probabilities are calibrated on documents that pass
    the base rules, since the probability affects only their outcome. If the sample does not include both classes,
    the model predicts the sample's smoothed positive rate for every text, or 0.5 if the sample is empty.
    """

    def extract_features(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        indices, values = zip(*hasher.features(words))
        passed = ~thresholds.base_failed(_text_counts(texts, words))
        fields = [
            pa.array(indices, pa.list_(pa.int32())),
            pa.array(values, pa.list_(pa.float32())),
            pa.array(passed),
        ]
        return pa.StructArray.from_arrays(fields, ["slots", "values", "passed"])

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts_df = texts_df.groupBy("doc_id", "quality").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    features = apply_text_udf(
        extract_features,
        "struct<slots: array<int>, values: array<float>, passed: boolean>",
        "text",
    )
    sample = (
        texts_df.withColumn("example", features)
        .select("doc_id", "quality", "example.*")
        .toArrow()
    )

    order = np.argsort(sample["doc_id"].to_numpy())
    rows = [
        (
            sample["slots"][row].values.to_numpy(),
            sample["values"][row].values.to_numpy(),
        )
        for row in order
    ]
    is_positive, passed = (
        sample[name].to_numpy()[order].astype(bool) for name in ("quality", "passed")
    )
    weights, bias = fit_calibrated(rows, is_positive, passed, 1 << hasher.bits)
    return QualityModel(hasher, weights.astype(np.float32), bias)


def score_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability``, the ``kept`` flag and these text statistics to each row:

    - ``n_words`` and ``word_chars``: the number of words and the number of code points in them;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 5-grams that occur more than once in the text.

    Each row is scored on its full text alone, so ids may be null or duplicated. Null and empty texts have no words
    and fail the base rules. The probability threshold is inclusive. Existing columns with the same name as an
    output column are overwritten, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        local_model = broadcast_model.value
        counts = _text_counts(texts, words)
        failed = thresholds.base_failed(counts)
        probability = sigmoid(
            local_model.bias + local_model.hasher.margins(words, local_model.weights)
        )
        keep_mask = ~failed & (probability >= thresholds.min_probability)
        return pa.StructArray.from_arrays(
            [*counts.values(), failed, probability, keep_mask], list(output_types)
        )

    output_types = dict.fromkeys(COUNTS, "bigint") | {
        "base_failed": "boolean",
        "quality_probability": "double",
        "kept": "boolean",
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    result_col = unique_column_name(documents, "_verdict")
    scored_df = documents.withColumn(
        result_col, apply_text_udf(score_batch, schema, make_valid_utf8("text"))
    )
    return scored_df.withColumns(
        {name: col(result_col)[name] for name in output_types}
    ).drop(result_col)
