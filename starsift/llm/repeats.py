"""Remove long repeated substrings from a corpus using suffix arrays (Lee et al., 2022).

The suffix array of a corpus does not fit in one task, so candidate matches are co-located first:

1. Split texts into segments such that equal windows of the minimum length have the same anchor.
2. Drop segments whose anchor occurs only once, as they contain no repeats. Count the rest by digest
   and fetch one copy of each, so a passage costs the same regardless of its number of duplicates.
3. Shuffle segments by anchor and search them block by block with ``bwt``.
4. If an anchor has too many segments for one block, split them again using longer anchors. The
   longest anchor is the whole window, which leaves one distinct segment per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.barrier import add_pushdown_barrier
from starsift.llm.batches import (
    Batches,
    flatten_binary_column,
    find_group_starts,
    rebatch_by_group,
)
from starsift.llm.bwt import repeated_starts
from starsift.llm.corpus import (
    deduplicate_with_counts,
    to_keyed_rows,
    settle,
    encode_utf8,
)
from starsift.llm.segments import split_into_segments
from starsift.session import shuffle_width

BLOCK_BYTES = 1 << 18

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the byte spans covered by substrings of length ``min_bytes`` that occur more than once.

    All occurrences count, including overlapping ones and those within the same text. Matches never
    cross text boundaries. ``block_bytes`` limits task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal repeated ``spans``
    (``start``, ``stop``) as UTF-8 byte offsets, and ``kept``, the bytes outside those spans.

    Null text is treated as empty, and long texts are searched in full. Duplicate rows count as
    repeats of each other. Null ids are treated like any other id. Empty input returns no rows.
    Other columns are ignored.
    """
    docs_with_spans = _with_spans(docs.select("doc_id", "text"), min_bytes, block_bytes)
    return docs_with_spans.select(
        "row.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(lambda edge, _: edge).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all other columns.

    Characters partially covered by a span are removed entirely, so texts remain valid UTF-8. Rows
    whose text becomes empty are dropped. Rows without repeats, including null and empty texts, are
    unchanged.
    """
    has_no_repeats = F.size("spans") == 0
    text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        _remove_spans(_align_to_char_boundary)
    )
    cleaned = _with_spans(docs, min_bytes, block_bytes).select(
        F.col("row").withField("text", text).alias("row"),
        has_no_repeats.alias("untouched"),
    )
    return (
        add_pushdown_barrier(cleaned, "row")
        .filter("untouched OR row.text != ''")
        .select("row.*")
    )


def _with_spans(docs: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    anchor_sizes = sorted(
        {max(1, min_bytes // 5), min_bytes - min_bytes // 12, min_bytes}
    )
    distinct_docs = deduplicate_with_counts(docs.select("doc_id", "text"))
    texts = distinct_docs.select("key", "copies", encode_utf8("row.text").alias("text"))
    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes, block_bytes)
    # With both sides materialized, Spark can split partitions skewed by duplicate rows.
    docs_with_spans = to_keyed_rows(docs).join(settle(spans), "key", "left")
    return docs_with_spans.select(
        "row",
        encode_utf8("row.text").alias("bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, anchor_sizes: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return ``key`` and maximal repeated ``spans``, given distinct texts and their ``copies``."""
    segments = settle(split_into_segments(texts, window_bytes, anchor_sizes[0]))
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("sightings"),
        ((F.sum("size") > block_bytes) & F.lit(len(anchor_sizes) > 1)).alias("crowded"),
    )
    # Spark's skew join optimization applies only if neither side comes directly from an aggregate.
    repeated_anchors = settle(anchor_stats.filter("sightings > 1").drop("sightings"))
    candidates = settle(segments.join(repeated_anchors, "anchor"))
    distinct_segments = settle(_fetch_distinct_segments(candidates, texts))

    repeats = _find_repeated_runs(
        distinct_segments.filter("NOT crowded"), window_bytes, block_bytes
    )
    hot_segments = distinct_segments.filter("crowded").selectExpr(
        "digest AS key", "copies", "text"
    )
    if not hot_segments.isEmpty():
        hot_spans = _find_repeated_spans(
            hot_segments, window_bytes, anchor_sizes[1:], block_bytes
        )
        repeats = repeats.unionByName(
            hot_spans.selectExpr("key AS digest", "inline(spans)")
        )
    locations = candidates.selectExpr("digest", "key", "start AS origin")
    absolute_span = F.expr("struct(origin + start AS start, origin + stop AS stop)")
    sorted_spans = F.sort_array(F.collect_set(absolute_span)).alias("stretches")
    spans_by_text = locations.join(repeats, "digest").groupBy("key").agg(sorted_spans)
    return spans_by_text.select("key", _merge_spans(F.col("stretches")).alias("spans"))


def _fetch_distinct_segments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its bytes as ``text`` and its count as ``copies``."""
    distinct_segments = candidates.groupBy("digest", "anchor", "crowded", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    segment = F.struct("digest", "anchor", "crowded", "copies", "place.start", "size")
    segments_by_text = distinct_segments.groupBy("place.key").agg(
        F.collect_list(segment).alias("orders")
    )

    def attach_text(segment: Column) -> Column:
        segment_text = F.substring("text", segment["start"] + 1, segment["size"])
        return segment.withField("text", segment_text).dropFields("start", "size")

    source_texts = texts.select("key", "text").join(segments_by_text, "key")
    return source_texts.select(F.inline(F.transform("orders", attach_text)))


def _find_repeated_runs(
    segments: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Return ``digest``, ``start`` and ``stop`` for each run of repeated windows in a segment."""
    rows_per_block = max(1, block_bytes // window_bytes)

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_group(batches, ["anchor"], rows_per_block):
            is_repeated, offsets = _flag_repeated_windows(block, window_bytes)
            edges = np.union1d(
                np.flatnonzero(is_repeated[1:] != is_repeated[:-1]) + 1, offsets
            )
            runs = np.flatnonzero(is_repeated[edges[:-1]])
            row_idx = np.searchsorted(offsets, edges[runs], "right") - 1
            yield pa.record_batch(
                {
                    "digest": block["digest"].take(row_idx),
                    "start": (edges[runs] - offsets[row_idx]).astype(np.int32),
                    "stop": (
                        edges[runs + 1] - offsets[row_idx] + window_bytes - 1
                    ).astype(np.int32),
                }
            )

    partitioned = segments.repartition(shuffle_width(segments), "anchor")
    schema = "digest binary, start int, stop int"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        search_partition, schema
    )


def _flag_repeated_windows(
    block: pa.RecordBatch, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a per-byte mask of repeated window starts in a block, and the segment offsets.

    Every window of a segment with multiple copies is already known to repeat, so the search skips
    anchors that have only such segments.
    """
    data, offsets = flatten_binary_column(block["text"])
    is_duplicate = block["copies"].to_numpy() > 1
    group_ids = find_group_starts(block["anchor"].to_numpy())
    needs_search = np.isin(group_ids, group_ids[~is_duplicate])
    is_repeated = np.zeros(len(data), bool)
    if needs_search.any():
        search_input = flatten_binary_column(block["text"].filter(needs_search))
        is_repeated[np.repeat(needs_search, np.diff(offsets))] = repeated_starts(
            *search_input, window_bytes
        )
    for row_idx in np.flatnonzero(is_duplicate):
        is_repeated[offsets[row_idx] : offsets[row_idx + 1] - window_bytes + 1] = True
    return is_repeated, offsets


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. Spans never nest, as their windows are distinct."""

    def is_group_start(span: Column, index: Column) -> Column:
        return F.coalesce(F.get(spans, index - 1)["stop"] < span["start"], F.lit(True))

    def is_group_end(span: Column, index: Column) -> Column:
        return F.coalesce(span["stop"] < F.get(spans, index + 1)["start"], F.lit(True))

    starts = F.filter(spans, is_group_start)["start"]
    stops = F.filter(spans, is_group_end)["stop"]
    return F.arrays_zip(starts, stops).cast(_SPANS_TYPE)


def _remove_spans(adjust_edge: Callable[[Column, int], Column]) -> Column:
    """Return ``bytes`` without ``spans`` as a string; ``adjust_edge`` may shift each span edge."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform("spans.stop", lambda edge: adjust_edge(edge, 1))
    )
    stops = F.transform("spans.start", lambda edge: adjust_edge(edge, -1))
    gaps = F.zip_with(
        starts,
        F.array_append(stops, F.length("bytes")),
        lambda start, stop: F.substring("bytes", start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(gaps, "")


def _align_to_char_boundary(edge: Column, direction: int) -> Column:
    """Return the nearest offset in ``direction`` that is not at a UTF-8 continuation byte."""
    offsets = [edge + direction * step for step in range(4)]
    flags = (
        F.substring("bytes", pos + 1, 1).between(b"\x80", b"\xbf") for pos in offsets
    )
    return F.coalesce(
        *(
            F.when(~is_continuation, pos)
            for is_continuation, pos in zip(flags, offsets)
        ),
        edge,
    )
