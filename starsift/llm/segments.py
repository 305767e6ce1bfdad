"""Split texts into overlapping segments such that equal windows have equal anchors.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash among its shorter
substrings. Adjacent windows usually share an anchor, and together they form a segment. Every window
of a text belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsift.llm.batches import (
    Batches,
    expand_counts,
    flatten_binary_column,
    split_batches_by_bytes,
)

_SEGMENT_SCHEMA = "start int, size int, anchor long, recurs boolean, digest binary"

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_BLOCK_BYTES = 4 << 20
_STRIDE = 1 << 14


def split_into_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Explode the non-null binary column ``text`` into one metadata row per segment.

    Each row has ``start``, ``size``, ``anchor``, a 128-bit ``digest`` and ``recurs``, which is false
    only if no two windows in the segment can be equal. The segment's bytes are not included.
    """
    passthrough_schema = texts.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def split_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(
            batches, _BLOCK_BYTES * (window_bytes - anchor_bytes + 1) // window_bytes
        ):
            data, offsets = flatten_binary_column(block["text"])
            if len(data) >= window_bytes:
                row_idx, columns = _compute_segments(
                    data, offsets, window_bytes, anchor_bytes
                )
                yield pa.record_batch(
                    {name: block[name].take(row_idx) for name in passthrough_cols}
                    | columns
                )

    return texts.mapInArrow(
        split_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(_SEGMENT_SCHEMA)]),
    )


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    change_points, anchors = _find_minimizers(data, window_bytes, anchor_bytes)
    ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    edges = np.unique(
        np.concatenate([change_points[1:][anchors[1:] != anchors[:-1]], offsets, ends])
    )
    row_idx = np.searchsorted(offsets, edges[:-1], "right") - 1

    # One anchor occurrence covers at most this many windows. Split longer runs (periodic text only).
    max_windows = window_bytes - anchor_bytes + 1
    run_idx, split_idx = expand_counts(
        -(-np.diff(edges) // max_windows) * (edges[:-1] < ends[row_idx])
    )
    row_idx = row_idx[run_idx]
    first_window = edges[run_idx] + split_idx * max_windows
    last_window = np.minimum(first_window + max_windows, edges[run_idx + 1]) - 1
    next_change = np.searchsorted(change_points, first_window, "right")
    view = memoryview(data)
    spans = zip(first_window.tolist(), (last_window + window_bytes).tolist())
    return row_idx, {
        "start": (first_window - offsets[row_idx]).astype(np.int32),
        "size": (last_window + window_bytes - first_window).astype(np.int32),
        "anchor": anchors[next_change - 1].view(np.int64),
        "recurs": np.searchsorted(change_points, last_window, "right") > next_change,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(view[a:b]) for a, b in spans], pa.binary()
        ),
    }


def _find_minimizers(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer may change, and its hash at each."""
    chunk_bytes = _STRIDE + window_bytes - 1
    hashes_per_window = window_bytes - anchor_bytes + 1
    powers = np.cumprod(np.full(chunk_bytes, _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(chunk_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(chunk_bytes, dtype=np.uint64)
    prefix_sums = np.zeros(chunk_bytes + 1, np.uint64)
    change_points, anchors = [], []
    for start in range(0, len(data) - window_bytes + 1, _STRIDE):
        chunk = data[start : start + chunk_bytes]
        count = len(chunk) - anchor_bytes + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        hashes = (
            prefix_sums[anchor_bytes : anchor_bytes + count] - prefix_sums[:count]
        ) * inverses[:count]
        minima = hashes & ~_POSITION_MASK | positions[:count]
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        chunk_changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        change_points.append(start + chunk_changes)
        anchors.append(hashes[minima[chunk_changes] & _POSITION_MASK])
    return np.concatenate(change_points), np.concatenate(anchors)
