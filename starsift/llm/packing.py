"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently.
A tournament tree over remaining capacity finds the first fit in logarithmic time (Johnson, 1974).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.llm.batches import (
    Batches,
    build_binary_column,
    sizes_to_offsets,
    expand_counts,
    split_batches_by_bytes,
)
from starsift.llm.corpus import encode_utf8
from starsift.llm.lots import salt_duplicates
from starsift.llm.tokens import BLOCK_BYTES, to_encoder_input, broadcast_encoder
from starsift.session import shuffle_width

GROUP_BYTES = 8 << 20

# Per-row overhead added to the text size, so that groups of empty texts are bounded too.
_ROW_BYTES = 64

_ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id long, lot long, start long, length long, doc_tokens long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    separator_id: int,
    payload: Mapping[str, Column] | None = None,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack every token of every row into sequences of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``separator_id``. Only documents longer than a
    sequence are split, into full-length pieces and a remainder. A group holds about ``group_bytes``
    of text. The result depends only on the input rows and the seed.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. If
    ``payload`` is given, its columns are computed from ``ids`` and replace it before the shuffle.

    Null or empty text yields only the separator. The full-length pieces of a very long text are
    distributed across all groups. Pieces of equal length are packed in a seeded order. Duplicate
    rows are all packed, and salting spreads large numbers of them across groups in small batches.
    Null ids are treated like any other id. Empty input returns no rows. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length(encode_utf8()).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_groups = total_bytes // group_bytes + 1
    payload = {"ids": F.col("ids")} if payload is None else payload
    pieces = _tokenize_and_split(docs, tokenizer_path, capacity, separator_id).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        *(column.alias(name) for name, column in payload.items()),
        F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens", "ids", "lot").alias(
            "draw"
        ),
    )
    output_schema = (
        StructType(pieces.schema.fields[:-1])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = pack_first_fit(group["length"].to_pylist(), capacity)
        sequence_ids = (group["group"][0].as_py() << 32) + np.array(bins, np.int64)
        return (
            group.drop_columns(["draw", "group", "task"])
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    # Assign groups round-robin; hash partitioning would give some tasks several times the mean load.
    num_partitions = min(num_groups, shuffle_width(docs))
    assigned = pieces.withColumn("group", F.pmod("draw", F.lit(num_groups)))
    assigned = assigned.withColumn(
        "task", (F.col("group") % num_partitions).cast("int")
    )
    return (
        assigned.repartitionById(num_partitions, "task")
        .groupBy("task", "group")
        .applyInArrow(pack_group, output_schema)
    )


def build_sequences(pieces: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``length``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the length is a power of two, which batches well
    without padding.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("length") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def pack_first_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin it fits in, and return the bin indices and offsets.

    Each leaf of the tree holds a bin's remaining capacity and each internal node holds the maximum
    of its children, so the first fit is found by descending left whenever the item fits there.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, separator_id: int
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def split_into_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, BLOCK_BYTES):
            ids, offsets = get_encoder().ids(block["text"])
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            row_indices, piece_indices = expand_counts(-(-doc_tokens // capacity))
            lengths = np.minimum(
                doc_tokens[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "lot": block["lot"].take(row_indices),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": build_binary_column(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), to_encoder_input().alias("text"))
    return salt_duplicates(texts).mapInArrow(split_into_pieces, _PIECE_SCHEMA)
