"""Executor-side helpers for slicing Arrow batches and viewing their columns as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def split_batches_by_bytes(
    batches: Batches, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text`` (must be non-null), or one oversized row."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` to about ``batch_size`` rows without splitting groups."""
    buffer = None
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(start, batch_size)
            buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
            last_group_start = find_group_starts(
                *(buffer[key].to_numpy() for key in keys)
            )[-1]
            if last_group_start and buffer.num_rows >= batch_size:
                yield buffer.slice(0, last_group_start)
                buffer = buffer.slice(last_group_start)
    if buffer is not None:
        yield buffer


def flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a non-null binary column."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``data`` between ``offsets``, without copying them."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand row ``i`` into ``counts[i]`` entries; return their row indices and in-row positions."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(counts)[row_indices],
    )


def find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each row's group, given sorted key columns."""
    is_group_start = np.zeros(len(keys[0]), bool)
    for key in keys:
        is_group_start[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
