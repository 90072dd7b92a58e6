"""Vectorized XXH64 hashing of many short slices of one buffer."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

from beatledger.llm.arrays import sliding_uint64

# The five primes of the xxHash specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of each ``data[start:end]``.

    Only long slices use the xxhash library, as its per-call overhead is several times the cost of hashing a few words.
    """
    lengths = ends - starts
    lanes = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) + np.uint64(seed) + _PRIME_5
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = _rotated(lanes[starts[indices] + offset] * _PRIME_2, 31) * _PRIME_1
        hashes[indices] = _rotated(hashes[indices] ^ lane, 27) * _PRIME_1 + _PRIME_4
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = (lanes[ends[indices] - (lengths[indices] & 7)] & 0xFFFFFFFF) * _PRIME_1
    hashes[indices] = _rotated(hashes[indices] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for remaining_bytes in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= remaining_bytes)
        hashes[indices] = (
            _rotated(
                hashes[indices] ^ data[ends[indices] - remaining_bytes] * _PRIME_5, 11
            )
            * _PRIME_1
        )
    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    hashes ^= hashes >> 32

    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    buffer = data.tobytes()
    spans = map(slice, starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh64_intdigest(buffer[span], seed) for span in spans),
        np.uint64,
        len(long_indices),
    )
    return hashes
