"""Count tokens per field or section using token offset mappings.

Encoding sections separately gives wrong counts because tokens can cross section boundaries. Each
document is instead encoded once, as a model would see it, and token spans are joined to sections.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    Batches,
    sizes_to_offsets,
    expand_counts,
    split_batches_by_bytes,
)
from starsift.llm.tokens import (
    BLOCK_BYTES,
    Encoder,
    to_encoder_input,
    broadcast_encoder,
)

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, stop: bigint>>"
_COUNTS_SCHEMA = (
    "doc_id bigint, section_no int, section string, start bigint, stop bigint, "
    "tokens bigint, crossing_tokens bigint, doc_tokens bigint"
)


class BoundaryRule(Enum):
    """Which character of a boundary-crossing token determines the section it is counted in."""

    FIRST = "first"
    MIDDLE = "middle"
    LAST = "last"


def section(name: str, start: Column, stop: Column) -> Column:
    """Build a section struct for the zero-based character range ``[start, stop)``."""
    return F.struct(F.lit(name).alias("name"), start.alias("start"), stop.alias("stop"))


def outline(text: Column | str = "text") -> Column:
    """Split a text into three contiguous sections, any of which may be empty.

    ``lead`` is the first sentence or line, including the whitespace character that ends it.
    ``footer`` is the last line of a multiline text, and ``body`` is everything in between.
    """
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    lead_stop = F.coalesce(
        F.nullifzero(F.regexp_instr(text, F.lit(r"(?<=[.!?])\s|\n"))), length
    )
    last_line_length = F.length(F.substring_index(text, "\n", -1))
    footer_start = F.when(text.contains("\n"), length - last_line_length).otherwise(
        length
    )
    return F.array(
        section("lead", F.lit(0), lead_stop),
        section("body", lead_stop, footer_start),
        section("footer", footer_start, length),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    parts = [F.coalesce(name, F.lit("")) for name in fields]
    parts[:-1] = [F.concat(part, F.lit(separator)) for part in parts[:-1]]
    sections, start = [], F.lit(0)
    for name, part in zip(fields, parts):
        sections.append(section(name, start, start + F.length(part)))
        start = start + F.length(part)
    return F.concat(*parts), F.array(*sections)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: BoundaryRule = BoundaryRule.LAST,
    text: Column | str = "text",
) -> DataFrame:
    """Count each document's tokens per section, in one pass without a shuffle.

    ``sections`` is an array of ``section`` structs. A token is counted in every section containing
    the character selected by ``rule`` (the later one if there are two middle characters), so counts
    for sections that partition a text sum to ``doc_tokens``. The default rule suits tokens that
    include a leading space.

    Returns one row per section: ``doc_id``, ``section_no``, ``section``, ``start``, ``stop``,
    ``tokens``, ``crossing_tokens`` (tokens only partly inside the section, regardless of where they
    are counted) and ``doc_tokens``.

    Null text is treated as empty, and long texts are encoded in full. Bounds are clipped to the
    text, and null bounds default to its start or end. A null or empty array is treated as one
    unnamed section covering the whole text. Duplicate rows and null ids are counted like any other.
    Empty input returns no rows. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    rule_value = rule.value

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, BLOCK_BYTES):
            yield _assign_tokens_to_sections(block, get_encoder(), rule_value)

    default_sections = F.array(F.lit(None)).cast(_SECTIONS_TYPE)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        to_encoder_input(text).alias("text"),
        sections.cast(_SECTIONS_TYPE).alias("sections"),
    )
    resolved_sections = F.when(F.size("sections") > 0, F.col("sections")).otherwise(
        default_sections
    )
    return rows.withColumn("sections", resolved_sections).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )


def _assign_tokens_to_sections(
    block: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    """Assign tokens to sections by binary search over the sorted token spans."""
    starts, stops = encoder.spans(block["text"])
    lengths = (
        pc.utf8_length(block["text"].cast(pa.string())).to_numpy().astype(np.int64)
    )
    text_offsets = sizes_to_offsets(lengths)

    row_idx, section_no = expand_counts(
        pc.list_value_length(block["sections"]).to_numpy()
    )
    names, section_starts, section_stops = block["sections"].flatten().flatten()
    section_starts = np.clip(
        section_starts.fill_null(0).to_numpy(), 0, lengths[row_idx]
    )
    section_stops = np.clip(
        pc.coalesce(section_stops, pa.array(lengths[row_idx])).to_numpy(),
        section_starts,
        lengths[row_idx],
    )
    low = text_offsets[row_idx] + section_starts
    high = text_offsets[row_idx] + section_stops

    if rule == "first":
        token_positions = starts
    else:
        token_positions = (
            stops - 1 if rule == "last" else starts + (stops - starts) // 2
        )
    num_overlapping = np.searchsorted(starts, high) - np.searchsorted(
        stops, low, "right"
    )
    num_contained = np.maximum(
        np.searchsorted(stops, high, "right") - np.searchsorted(starts, low), 0
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_idx),
            "section_no": section_no.astype(np.int32),
            "section": names,
            "start": section_starts,
            "stop": section_stops,
            "tokens": np.searchsorted(token_positions, high)
            - np.searchsorted(token_positions, low),
            "crossing_tokens": np.where(high > low, num_overlapping - num_contained, 0),
            "doc_tokens": np.diff(np.searchsorted(starts, text_offsets))[row_idx],
        }
    )
