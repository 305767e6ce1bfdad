"""From a log of film reviews to chunks, text pairs and training batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starsift.functions import strict_json
from starsift.operators.numbering import with_position
from starsift.session import shuffle_width

CHUNK_SIZE = 300
BATCH_SIZE = 8
EPOCHS = 3
WARMUP_PERCENT = 10
VECTOR_SIZE = 16


def parse_pairs(
    messages: DataFrame, anchor: str = "review", positive: str = "movie"
) -> DataFrame:
    """Add ``is_object``, the payload's two texts ``anchor`` and ``positive``, and ``is_pair``.

    A message is a pair if both texts are non-empty JSON strings.
    """
    fields = {
        "is_object": strict_json.is_object(),
        "anchor": strict_json.string(anchor),
        "positive": strict_json.string(positive),
    }
    parsed = strict_json.extract_fields(messages, "payload", fields)
    return parsed.withColumn(
        "is_pair", F.expr("coalesce(anchor != '' AND positive != '', false)")
    )


def filter_text_pairs(parsed: DataFrame) -> DataFrame:
    return parsed.filter("is_pair")


def is_valid_vector(column: str, size: int = VECTOR_SIZE) -> Column:
    """Whether an array holds ``size`` finite numbers, not all zero."""
    # array_contains is null for an array with a null, and NaN is greater than infinity.
    return F.expr(
        f"""size({column}) = {size} AND NOT array_contains({column}, float('-inf'))
            AND array_max({column}) < float('inf')
            AND (array_max({column}) != 0 OR array_min({column}) != 0)"""
    )


def has_valid_vectors() -> Column:
    """Whether the base encoder gave a usable vector of both texts of a message."""
    return is_valid_vector("review_vec") & is_valid_vector("movie_vec")


def with_vectors(messages: DataFrame) -> DataFrame:
    return messages.filter(has_valid_vectors())


def assign_chunks(
    df: DataFrame,
    order: str = "msg_offset",
    size: int = CHUNK_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``chunk_id``, ``position`` in the chunk and ``released``, by the unique ``order``.

    A chunk is released only once a further row follows it, so the last chunk always waits. Each
    group of ``by``, such as a topic partition, is a log of its own.
    """
    return (
        with_position(df, order, by)
        .withColumns(
            {
                "chunk_id": F.expr(f"position DIV {size}"),
                "released": F.expr(f"position DIV {size} < (total - 1) DIV {size}"),
                "position": F.expr(f"CAST(position % {size} AS INT)"),
            }
        )
        .drop("total")
    )


def get_released_chunks(
    df: DataFrame,
    order: str = "msg_offset",
    size: int = CHUNK_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """The rows of released chunks: a tumbling count window over a stored log."""
    return assign_chunks(df, order, size, by).filter("released").drop("released")


def assign_consecutive_batches(
    df: DataFrame, order: str = "msg_offset", size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_id`` to rows taken ``size`` at a time; an incomplete last batch is left out."""
    return (
        with_position(df, order)
        .withColumn("batch_id", F.expr(f"position DIV {size}"))
        .filter(f"batch_id < total DIV {size}")
        .drop("position", "total")
    )


def assign_distinct_batches(
    pairs: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no``: full batches within each chunk, in which no two pairs share a text.

    The other pairs of a batch serve as negatives, so a repeated text would be a false one. Pairs
    go first-fit in log order; those left in unfilled batches get null. A task sees one chunk at a
    time.
    """

    def pack(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("msg_offset")
        batches = pack_full_batches(to_text_tuples(chunk), batch_size)
        numbers = {row: number for number, batch in enumerate(batches) for row in batch}
        batch_no = pa.array(map(numbers.get, range(len(chunk))), pa.int32())
        return chunk.append_column("batch_no", batch_no)

    schema = StructType(
        [*pairs.schema.toNullable(), StructField("batch_no", IntegerType())]
    )
    chunks = pairs.repartition(shuffle_width(pairs), "chunk_id").groupBy("chunk_id")
    return chunks.applyInArrow(pack, schema)


def build_training_schedule(
    chunks: DataFrame, batch_size: int = BATCH_SIZE, epochs: int = EPOCHS
) -> DataFrame:
    """Per chunk of parsed messages: its ``last_offset``, ``pairs`` and steps of training."""
    steps = f"(pairs DIV {batch_size})"
    return (
        chunks.groupBy("chunk_id")
        .agg(
            F.max("msg_offset").alias("last_offset"),
            F.count_if("is_pair").alias("pairs"),
        )
        .selectExpr(
            "chunk_id",
            "last_offset",
            "int(pairs) AS pairs",
            f"int({steps}) AS steps_per_epoch",
            f"int({steps} * {epochs}) AS total_steps",
            f"int({steps} * {epochs * WARMUP_PERCENT} DIV 100) AS warmup_steps",
        )
    )


def warmup_steps(pairs: int, epochs: int = EPOCHS) -> int:
    """The warm-up that ``training_schedule`` gives so many pairs."""
    return pairs // BATCH_SIZE * epochs * WARMUP_PERCENT // 100


def to_text_tuples(pairs: pa.Table) -> list[tuple[str, str]]:
    return list(zip(pairs["anchor"].to_pylist(), pairs["positive"].to_pylist()))


def pack_full_batches(
    texts: Sequence[tuple], batch_size: int = BATCH_SIZE
) -> list[list[int]]:
    """The rows of each batch that first fit fills, in the order in which they were opened."""
    return [
        rows
        for _, rows in _pack_first_fit(texts, batch_size)
        if len(rows) == batch_size
    ]


def pack_padded_batches(
    texts: Sequence[tuple], batch_size: int = BATCH_SIZE
) -> list[list[int]]:
    """Like ``full_batches``, but an unfilled batch borrows pairs from the others instead of being
    dropped, so the pairs of a very frequent film are all trained on."""
    batches = _pack_first_fit(texts, batch_size)
    lenders = cycle(enumerate(texts))
    for seen, rows in batches:
        offers = (
            each for each in islice(lenders, len(texts)) if seen.isdisjoint(each[1])
        )
        for row, pair in islice(offers, batch_size - len(rows)):
            seen.update(pair)
            rows.append(row)
    return [rows for _, rows in batches if len(rows) == batch_size]


def _pack_first_fit(
    texts: Sequence[tuple], batch_size: int
) -> list[tuple[set, list[int]]]:
    """Put each pair into the first batch with room and without its texts; gives texts and rows."""
    batches, filling = [], []
    for row, pair in enumerate(texts):
        slot = next(
            (i for i, (seen, _) in enumerate(filling) if seen.isdisjoint(pair)), None
        )
        if slot is None:
            slot = len(filling)
            batches.append((set(), []))
            filling.append(batches[-1])
        seen, rows = filling[slot]
        seen.update(pair)
        rows.append(row)
        if len(rows) == batch_size:
            del filling[slot]
    return batches
