"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on ``uint64`` in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window in O(log ``window_size``) steps. The operands of ``combine`` may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``window_size`` hashes."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix64(left * GOLDEN_RATIO + right)
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as consecutive integer codes from 0, in order of first occurrence."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode().indices.to_numpy()


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code from :func:`factorize`."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian ``uint64`` starting at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each ``values[offsets[i]:offsets[i + 1]]``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
