"""Tokenize a batch of texts into flat arrays of words, splitting on ASCII whitespace."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatledger.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]`` up to ``offsets[t + 1]``."""

    def __init__(self, texts: pa.Array):
        # Append a space to each text so that words do not merge across text boundaries.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_bounds = arrays.flatten_bytes(padded)
        self._in_word = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each followed by one space, and the word offsets into that buffer."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = 0x20, True
        return data[keep_mask], arrays.lengths_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx = arrays.list_parent_indices(chunk_counts)
        chunk_offsets = 8 * arrays.concat_ranges(0, chunk_counts)
        remaining_bytes = lengths[word_idx] - chunk_offsets
        excess_bits = 8 * np.maximum(8 - remaining_bytes, 0)
        chunks = arrays.sliding_uint64(self.data)[
            self.starts[word_idx] + chunk_offsets
        ] << excess_bits.view(np.uint64)
        prefix_sums = np.cumsum(
            arrays.mix64(chunks + remaining_bytes.view(np.uint64) * arrays.GOLDEN_RATIO)
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets into ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 0b10), byte_offsets
        )

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of n-grams of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's text index, first word index, and a hash that identifies equal n-grams within a text."""
        counts = self.window_counts(width)
        text_idx = arrays.list_parent_indices(counts)
        first_word_idx = arrays.concat_ranges(self.offsets[:-1], counts)
        return (
            text_idx,
            first_word_idx,
            arrays.window_hashes(self.hashes, width)[first_word_idx]
            + text_idx.view(np.uint64),
        )
