"""Document fingerprinting with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

The k-mers of a text are made unique by numbering their occurrences. For each of several random
permutations, the smallest few are selected, restored to text order and hashed as a tuple. Two texts
match in an entry only if they share those k-mers, with the same occurrence numbers and in the same
order, so similarity decreases with edit distance even when the set of k-mers is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import to_code_points, find_group_starts
from starsift.llm.corpus import encode_utf8

# Odd multipliers with well-mixed bits, and a padding value outside the Unicode range.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_PADDING_CODE_POINT = 0x110000

# A sort key packs a hash into its upper 32 bits and an index into its lower 32 bits.
_HALF_WORD_BITS = np.uint64(32)
_INDEX_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``entries`` hashes, each over ``tuple_size`` ``k``-character k-mers.

    All permutations are derived from one hash: the k-mers are placed on a hash ring, and each
    permutation starts at a different point. Each is therefore uniformly random, and a text is
    sorted only once for all of them.
    """

    k: int = 8
    tuple_size: int = 2
    entries: int = 64
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Return the signature of the full text as an int array. Null text is treated as empty."""

        @F.arrow_udf("array<int>")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            hashes = [
                self.sign(text.as_py().decode(errors="replace")) for text in texts
            ]
            return pa.array(hashes, pa.list_(pa.int32()))

        return compute_signatures(encode_utf8(text))

    def sign(self, text: str) -> np.ndarray:
        kmer_hashes = self._kmer_hashes(text)
        indices = np.arange(len(kmer_hashes), dtype=np.uint64)
        sorted_keys = np.sort(kmer_hashes & ~_INDEX_MASK | indices)
        sorted_hashes = sorted_keys & ~_INDEX_MASK
        occurrence_hashes = _mix_bits(
            sorted_hashes | indices - find_group_starts(sorted_hashes).view(np.uint64)
        )
        ring = np.sort(occurrence_hashes & ~_INDEX_MASK | indices)

        start_points = (
            np.arange(self.entries, dtype=np.uint64) * ((1 << 32) // self.entries)
            << _HALF_WORD_BITS
        )
        ring_indices = np.searchsorted(ring, start_points)[:, None] + np.arange(
            self.tuple_size
        )
        positions = np.sort(
            sorted_keys[ring.take(ring_indices, mode="wrap") & _INDEX_MASK]
            & _INDEX_MASK
        )
        hashes = start_points
        for selected_hashes in kmer_hashes[positions].T:
            hashes = _mix_bits(hashes + selected_hashes)
        return (hashes >> _HALF_WORD_BITS).astype(np.uint32).view(np.int32)

    def _kmer_hashes(self, text: str) -> np.ndarray:
        """Hash the k-mer at each position. Text shorter than ``k`` is padded to a single k-mer."""
        code_points = np.full(max(len(text), self.k), _PADDING_CODE_POINT, np.uint64)
        code_points[: len(text)] = to_code_points(text)
        hashes = code_points + np.uint64(self.seed << 21)
        width = 1
        while width < self.k:
            shift = min(width, self.k - width)
            hashes = hashes[:-shift] * _HASH_MULTIPLIER + (
                hashes[shift:] ^ hashes[shift:] >> _HALF_WORD_BITS
            )
            hashes *= _MIX_MULTIPLIER
            width += shift
        return _mix_bits(hashes)


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and the ``signature`` of the full text for each row, without a shuffle.

    A signature depends only on the text, so identical texts and duplicate rows match, and null ids
    are allowed. Null text is treated as empty. Text shorter than a k-mer matches only identical
    text. Empty input returns no rows. Other columns are ignored.
    """
    return docs.select("doc_id", sketch.signature("text").alias("signature"))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of entries that match between two signatures."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight hexadecimal digits per entry."""
    digits = F.transform(
        signature, lambda entry: F.right(F.hex(entry + F.lit(1 << 40)), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> _HALF_WORD_BITS) * _MIX_MULTIPLIER
    return (values ^ values >> _HALF_WORD_BITS) * _HASH_MULTIPLIER
