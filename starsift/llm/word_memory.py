"""A hash table that caches the token IDs of previously encoded words.

Lookup and insertion time is proportional to the input size, not the cache size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import flatten_binary_column

_SLOT_BITS = 22
_MAX_PROBES = 3
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_POWERS = np.cumprod(np.full(256, _HASH_BASE, np.uint64))


class WordCache:
    """A cache of non-empty words and their token IDs, indexed in insertion order.

    Hits are verified by comparing the words. A word whose probe slots were all occupied when it
    was added is treated as a cache miss.
    """

    def __init__(self):
        self._slots = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._words = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.uint32)
        self._count = 0

    @property
    def nbytes(self) -> int:
        return self._words.nbytes(self._count) + self._ids.nbytes(self._count)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, or -1 on a miss."""
        buffers = [
            None,
            pa.py_buffer(self._words.bounds),
            pa.py_buffer(self._words.values),
        ]
        cached_words = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        indices = np.full(len(words), -1)
        for slots in _compute_probe_slots(words):
            rows = np.flatnonzero(indices < 0)
            candidates = self._slots[slots[rows]]
            rows = rows[candidates >= 0]
            candidates = candidates[candidates >= 0]
            is_match = pc.equal(
                cached_words.take(candidates), words.take(rows)
            ).to_numpy(zero_copy_only=False)
            indices[rows[is_match]] = candidates[is_match]
        return indices

    def add(self, words: pa.Array, ids: pa.ListArray) -> np.ndarray:
        """Cache words with their token IDs and return their cache indices."""
        indices = self._count + np.arange(len(words))
        offsets = ids.offsets.to_numpy()
        self._words.put(self._count, *flatten_binary_column(words))
        self._ids.put(self._count, ids.flatten().to_numpy(), offsets - offsets[0])
        self._count += len(words)
        pending = np.ones(len(words), bool)
        for slots in _compute_probe_slots(words):
            can_insert = pending & (self._slots[slots] < 0)
            self._slots[slots[can_insert]] = indices[can_insert]
            pending &= self._slots[slots] != indices
        return indices

    def ids(self, indices: np.ndarray) -> pa.ListArray:
        offsets = self._ids.bounds[: self._count + 1]
        return pa.ListArray.from_arrays(offsets, self._ids.values).take(indices)

    def forget_newer_half(self) -> None:
        self._count //= 2
        self._slots[self._slots >= self._count] = -1


class _RaggedBuffer:
    """Variable-length arrays stored contiguously, with spare capacity for appends."""

    def __init__(self, kind: type):
        self.values = np.zeros(1, kind)
        self.bounds = np.zeros(1, np.int32)

    def nbytes(self, count: int) -> int:
        return self.values[: self.bounds[count]].nbytes + self.bounds[:count].nbytes

    def put(self, index: int, values: np.ndarray, offsets: np.ndarray) -> None:
        start = int(self.bounds[index])
        self.values = _write_at(self.values, start, values)
        self.bounds = _write_at(self.bounds, index, start + offsets)


def _write_at(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    stop = start + len(values)
    if stop > len(array):
        array = np.pad(array[:start], (0, len(values) + stop // 4))
    array[start:stop] = values
    return array


def _compute_probe_slots(words: pa.Array) -> np.ndarray:
    """Return the hash table slot of every word, with one row per probe."""
    data, offsets = flatten_binary_column(words)
    # Byte positions within a word wrap modulo 256 through uint8 arithmetic.
    starts = np.repeat(offsets[:-1].astype(np.uint8), np.diff(offsets))
    powers = _HASH_POWERS.take(
        np.resize(np.arange(256, dtype=np.uint8), len(data)) - starts
    )
    hashes = np.add.reduceat(powers * data, offsets[:-1]) + np.diff(offsets).astype(
        np.uint64
    )
    hashes ^= hashes >> np.uint64(32)
    return (
        _HASH_POWERS[:_MAX_PROBES, None] * hashes >> np.uint64(64 - _SLOT_BITS)
    ).view(np.int64)
