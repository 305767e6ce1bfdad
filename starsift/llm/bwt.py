"""Compute the longest common prefix (LCP) array of a bounded block from its BWT.

Suffixes that share a prefix form an interval of the suffix array. The Burrows-Wheeler transform
(BWT) maps that interval to the intervals of the prefix's one-symbol left extensions. Expanding
intervals breadth first yields LCP values in increasing order (Beller, Gog, Ohlebusch and
Schnattinger, 2013), so the search can stop at the minimum repeat length.
"""

from __future__ import annotations

import numpy as np

from starsift.llm.batches import find_group_starts


def repeated_starts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start a repeated substring of ``length`` bytes in the
    texts delimited by ``bounds``. Substrings cannot cross a text boundary."""
    # Reserve 0 as the block sentinel and 1 as the text terminator; densely encode the bytes in use.
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0) + 1
    symbols = np.append(np.insert(alphabet[data], bounds[1:], 1), 0)
    suffixes = build_suffix_array(symbols, length)
    lcp = build_bounded_lcp_array(symbols[suffixes - 1], length)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = (lcp[:-1] == length) | (lcp[1:] == length)
    remaining_bytes = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    return is_repeated[symbols > 1] & (remaining_bytes >= length)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, by prefix doubling.

    The last symbol must be a unique 0. Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    positions, tied = np.arange(size), np.arange(size)
    while True:
        keys, tied = _sort_by_key(keys, tied, index_bits)
        suffixes[positions] = tied
        group_ranks = positions[find_group_starts(keys)]
        rank[tied] = group_ranks
        same_key = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        unresolved = np.flatnonzero(same_key[1:] | same_key[:-1])
        if prefix_length >= depth or not len(unresolved):
            return suffixes
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = group_ranks[unresolved] << index_bits | rank[tied + prefix_length]
        prefix_length *= 2


def build_bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of the suffixes ranked ``i - 1`` and ``i``, capped at ``limit``.

    The first interval to end just before rank ``i`` corresponds to the shortest prefix that
    distinguishes the two. Only those intervals are expanded, so there are fewer of them than
    suffixes.
    """
    levels = _build_wavelet_levels(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    intervals = np.array([[0, len(bwt)]], np.int32)
    for depth in range(limit):
        intervals = _extend_backward(levels, intervals)
        intervals = intervals.compress(lcp.take(intervals[:, 1]) == limit, axis=0)
        if not len(intervals):
            break
        lcp[intervals[:, 1]] = depth
    return lcp


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key. Pack each pair into one word when it fits, which sorts several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (1 << value_bits) - 1


def _build_wavelet_levels(bwt: np.ndarray) -> list[np.ndarray]:
    """Return cumulative zero-bit counts for each pass of a stable radix sort of the BWT.

    That sort is the last-to-first (LF) mapping, so following an interval through the passes splits
    it by preceding symbol and maps each part to its left extension.
    """
    levels, bwt = [], bwt.astype(np.uint16)
    for bit in range(int(bwt.max()).bit_length()):
        is_zero = bwt & (1 << bit) == 0
        zero_counts = np.zeros(len(bwt) + 1, np.int32)
        np.cumsum(is_zero, out=zero_counts[1:])
        levels.append(zero_counts)
        bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])
    return levels


def _extend_backward(levels: list[np.ndarray], intervals: np.ndarray) -> np.ndarray:
    for zero_counts in levels:
        zero_ranks = zero_counts.take(intervals)
        children = np.concatenate(
            [zero_ranks, intervals - zero_ranks + zero_counts[-1]]
        )
        intervals = children.compress(children[:, 0] < children[:, 1], axis=0)
    return intervals
