"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced comparison.

If the 64 bits are split into ``radius + 1`` parts, fingerprints within that Hamming radius match
exactly on at least one part. Distinct fingerprints are therefore bucketed once per part, and
oversized buckets are split the same way on their remaining bits. No matching pair is missed, bucket
sizes are bounded, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import Batches, find_group_starts, rebatch_by_group
from starsift.llm.bit_slices import BITS, find_hamming_pairs
from starsift.llm.components import connected_components, union_components
from starsift.llm.corpus import deduplicate_with_counts, row_key, settle, encode_utf8
from starsift.operators.skew import Salting, salted_join

MAX_BUCKET = 4096

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_BLOCK_ROWS = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a full text, as a signed long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(encode_utf8(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster rows by transitively connecting fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    in the cluster.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are
    hashed in full. Duplicate rows are all returned, in the same cluster. ``component_id`` is null
    only if all ids in the cluster are null. Empty input returns no rows. Other columns are ignored.
    """
    rows = settle(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    # With both sides materialized, Spark can split partitions skewed by a frequent fingerprint.
    representatives = settle(
        _select_representatives(rows, F.col("doc_id"), radius, max_bucket)
    )
    return rows.join(representatives, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``find_near_duplicates``.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = settle(docs.select(row_key().alias("key"), fingerprint))
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    keys_to_keep = (
        _select_representatives(rows, sort_key, radius, max_bucket)
        .filter("leads")
        .select("leader.key")
    )
    return (
        deduplicate_with_counts(docs)
        .join(settle(keys_to_keep), "key", "left_semi")
        .select("row.*")
    )


def cluster_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has a near match, with its cluster's ``root``."""
    if not 0 <= radius < BITS or 2**radius > max_bucket:
        raise ValueError(
            "radius must lie between 0 and the binary logarithm of max_bucket"
        )

    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, ["mask", "bucket"], _BLOCK_ROWS):
            fingerprints = block["fingerprint"].to_numpy()
            starts = find_group_starts(
                block["mask"].to_numpy(), block["bucket"].to_numpy()
            )
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_hamming_pairs(
                fingerprints.view(np.uint64), starts, radius
            ):
                roots = union_components(roots, node_idx[left], node_idx[right])
            non_roots = np.flatnonzero(nodes[roots] != nodes)
            yield pa.record_batch(
                {"high": nodes[non_roots], "low": nodes[roots[non_roots]]}
            )

    buckets = _build_candidate_buckets(
        distinct_fingerprints.select("fingerprint"), radius, max_bucket
    )
    partitioned = buckets.repartition("mask", "bucket").sortWithinPartitions(
        "mask", "bucket"
    )
    components = connected_components(
        partitioned.mapInArrow(find_edges, "high long, low long")
    )
    return components.withColumnRenamed("node", "fingerprint")


def _select_representatives(
    rows: DataFrame, sort_key: Column, radius: int, max_bucket: int
) -> DataFrame:
    """Return each fingerprint with its cluster's minimum ``sort_key`` as ``leader``.

    ``leads`` is true if one of the fingerprint's own rows has that minimum.
    """
    fingerprints = settle(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    clusters = cluster_fingerprints(fingerprints, radius, max_bucket)
    min_keys = (
        clusters.join(fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("least"))
    )
    representative = F.coalesce("least", "first")
    clusters_with_min = salted_join(clusters, min_keys, "root", ["fingerprint"])
    return fingerprints.join(clusters_with_min, "fingerprint", "left").select(
        "fingerprint",
        representative.alias("leader"),
        representative.eqNullSafe(F.col("first")).alias("leads"),
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket`` fingerprints that match on the bits in ``mask``.

    Each pass fixes more bits, and a bucket with few unmasked bits cannot hold many distinct values,
    so the number of passes and masks is bounded by the radius alone.
    """
    pending, masks = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0]
    finished = []
    while masks:
        map_args = [
            arg for mask in masks for arg in (mask, _refine_mask(mask, radius + 1))
        ]
        refined_masks = F.create_map(*map(F.lit, map_args)).cast(
            "map<long, array<long>>"
        )[F.col("mask")]
        members = pending.withColumn("mask", F.explode(refined_masks))
        members = members.withColumn("bucket", F.expr("fingerprint & mask"))
        bucket_sizes = settle(
            members.groupBy("mask", "bucket").count().filter("count > 1")
        )
        salting = Salting(bucket_sizes, "bucket", weight="count")
        candidates = settle(
            salting.join(members, bucket_sizes, ["fingerprint"], also_on=["mask"])
        )
        finished.append(candidates.filter(F.col("count") <= max_bucket).drop("count"))
        pending = candidates.filter(F.col("count") > max_bucket).select(
            "fingerprint", "mask"
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(lambda left, right: left.unionByName(right), finished)


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    """Extend ``mask`` with each of ``num_parts`` groups of its unset bits, as signed longs."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << BITS - 1]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[part::num_parts]) for part in range(num_parts)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
