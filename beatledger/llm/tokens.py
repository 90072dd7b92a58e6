"""Tokenize text with a public BPE tokenizer, encoding each distinct word separately.

The supported tokenizers never merge the end of a word with the following whitespace, or a letter with the
following punctuation. A text can therefore be split at those boundaries and its segments' ids concatenated.
Ids are stored *packed*, as the bytes of little-endian unsigned integers just wide enough for the vocabulary.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from beatledger.functions import ColumnOrName
from beatledger.llm import arrays
from beatledger.llm.batches import apply_text_udf

PUNCTUATION = ".,;:!?"

# Maximum size in bytes of each worker's cache of words and their token ids.
MEMO_BYTES = 32 << 20

# Each slice of texts scans the whole cache, so slices are larger than the default.
ENCODING_SLICE_BYTES = 4 << 20

_WORDS_PER_CALL = 5_000

# Non-ASCII Unicode whitespace characters.
_WIDE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

# Sample text with every kind of split boundary, used to validate that a tokenizer does not merge across them.
_PROBE_TEXT = "It's 1999, isn't it?\n\n  Yes.\nNo; e.g. naïve  café: of the 12 345!\n"


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_STARTS_PART = _byte_set(" \n" + PUNCTUATION)
_IS_SPACE = _byte_set(" \t\n\v\f\r")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_WIDE_SPACE = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(space.encode()[-2:], "big") for space in _WIDE_SPACES],
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizers, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable segments and return them with each text's segment offset."""
    data, text_offsets = arrays.flatten_bytes(texts)
    candidates = np.flatnonzero(_STARTS_PART.take(data))
    prev_byte = data.take(candidates - 1, mode="clip")
    prev_two_bytes = (
        data.take(candidates - 2, mode="clip").astype(np.intp) << 8 | prev_byte
    )
    follows_word = ~_IS_SPACE[prev_byte] & ~_ENDS_WIDE_SPACE[prev_two_bytes]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SPACE[data[candidates]], follows_word, _IS_LETTER[prev_byte]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class WordEncoder:
    """A tokenizer wrapper that encodes Arrow arrays and caches token ids per word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, bypassing the cache."""
        encoded_chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            encoded_chunks.append(
                arrays.binary_array(np.array(encoding.ids, self.id_type), offsets)
            )
        return pa.concat_arrays(encoded_chunks)

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self.encode_words(uncached_words)])
        ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        data, word_offsets = arrays.flatten_bytes(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        ids = data.view(self.id_type)
        offsets = word_offsets[text_offsets] // self.id_type.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer that is read once on the driver and broadcast, so executors do not need access to its file."""

    definition: Broadcast
    id_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Load a Hugging Face ``tokenizers`` JSON file, with truncation and padding disabled."""
        definition = Path(path).read_text("utf-8")
        encoder = _encoder(definition)
        added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        probe_text = _PROBE_TEXT + "".join(
            f"a {token.content} b{token.content}." for token in added_tokens
        )
        if (
            encoder.encode(pa.array([probe_text]))[0].tolist()
            != encoder.tokenizer.encode(probe_text, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"The tokens of {path} span words, so it cannot be applied word by word."
            )
        return cls(spark.sparkContext.broadcast(definition), encoder.id_type.itemsize)

    @property
    def encoder(self) -> WordEncoder:
        """The cached encoder for the current process."""
        return _encoder(self.definition.value)

    def check_id(self, token_id: int) -> None:
        """Raise ``ValueError`` if the token id does not fit in an unsigned integer of ``id_bytes`` bytes."""
        if not 0 <= token_id < 256**self.id_bytes:
            raise ValueError(
                f"The id {token_id} does not fit in {self.id_bytes} bytes."
            )

    def packed_ids(self, text: ColumnOrName, end_id: int | None = None) -> Column:
        """Encode the full text as packed token ids. Null is treated as an empty string."""
        return apply_text_udf(
            lambda texts: arrays.binary_array(*self.encoder.encode(texts, end_id)),
            "binary",
            make_valid_utf8(text),
            slice_bytes=ENCODING_SLICE_BYTES,
        )


def _unpack_ids(
    packed_ids: pa.Array, id_bytes: int, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(packed_ids)
    return data.view(f"<u{id_bytes}").astype(dtype), offsets // id_bytes


def unpack_id_array(packed_ids: ColumnOrName, id_bytes: int) -> Column:
    """Unpack token ids of ``id_bytes`` bytes each into an ``array<int>``."""
    return apply_text_udf(
        lambda ids: arrays.list_array(*_unpack_ids(ids, id_bytes, "<i4")),
        "array<int>",
        packed_ids,
    )


def widen_packed_ids(packed_ids: ColumnOrName, id_bytes: int) -> Column:
    """Widen packed token ids from ``id_bytes`` bytes to four bytes each."""
    return apply_text_udf(
        lambda ids: arrays.binary_array(*_unpack_ids(ids, id_bytes, "<u4")),
        "binary",
        packed_ids,
    )
