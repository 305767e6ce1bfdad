"""Bit-sliced Hamming distance: compare a fingerprint with 64 others per machine word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starsift.llm.batches import expand_counts

BITS = 64

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_ONE = np.uint64(1)
_ROWS_PER_STEP = 1024


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Match each row with the earlier rows in its bucket that differ in at most ``radius`` bits.

    ``bucket_starts`` holds the start index of each row's bucket. Yields pairs of row index arrays,
    processing a bounded number of rows at a time.
    """
    planes = to_bit_planes(fingerprints)
    probe_rows = np.flatnonzero(bucket_starts < np.arange(len(fingerprints)))
    for start in range(0, len(probe_rows), _ROWS_PER_STEP):
        rows = probe_rows[start : start + _ROWS_PER_STEP]
        indices, block_offsets = expand_counts(
            (rows - 1) // _LANES - bucket_starts[rows] // _LANES + 1
        )
        rows = rows[indices]
        blocks = bucket_starts[rows] // _LANES + block_offsets
        block_starts = blocks * _LANES
        lane_masks = _lane_mask_from(
            bucket_starts[rows] - block_starts
        ) & ~_lane_mask_from(rows - block_starts)
        indices, lane_masks = _match_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield rows[indices[matches]], block_starts[indices[matches]] + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``i`` of ``[p, b]`` is bit ``p`` of row ``64 * b + i``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return matching indices and lane masks.

    Each lane has a bit-sliced counter, initialized to overflow when the distance exceeds
    ``radius``. A block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        a, b = (
            planes[p][blocks] ^ -(probes >> np.uint64(p) & _ONE)
            for p in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        partial_sum = counter[0] ^ a
        carry = counter[0] & a | partial_sum & b
        counter[0] = partial_sum ^ b
        for bit in range(1, counter_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        lane_masks = lane_masks & ~carry
        if len(active := np.flatnonzero(lane_masks)) < len(lane_masks):
            state = (indices, probes, blocks, lane_masks, *counter)
            indices, probes, blocks, lane_masks, *counter = (
                values[active] for values in state
            )
        if not len(indices):
            break
    return indices, lane_masks


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < _LANES,
        _ALL_LANES_MASK << np.clip(start, 0, _LANES - 1).astype(np.uint64),
        0,
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
