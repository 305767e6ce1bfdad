"""Test first-fit bin packing against a linear scan and check that packing is lossless."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import lots, queries
from starsift.llm.packing import build_sequences, pack_first_fit, pack_documents
from starsift.llm.tokens import resolve_tokenizer_path
from tests.llm.brute_force import encode
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    documents,
    generate_prose,
    row,
)
from tests.support import sort_rows, collect_sorted_rows, read_table_rows

ROWS = documents([generate_prose(n, 1 + n % 45) for n in range(300)])


def split_document(doc_id, text, capacity, separator_id):
    ids = np.array([*encode(text).ids, separator_id], "<u4")
    return [
        (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
        for start in range(0, len(ids), capacity)
    ]


def packing_efficiency(chunks, capacity):
    """Assert that each sequence's chunks are contiguous and fit; return the capacity utilization."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [0, *accumulate(lengths[:-1])] == list(offsets) and sum(
            lengths
        ) <= capacity
    return sum(chunk.length for chunk in chunks) / (capacity * len(sequences))


@given(st.lists(st.integers(1, 10), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(n for n, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*pack_first_fit(lengths, 10))) == expected


@pytest.mark.parametrize("group_bytes", [1 << 30, 30_000])
def test_every_token_is_packed_exactly_once(spark, group_bytes):
    rows = ROWS + EDGE_CASE_ROWS
    packed_df = pack_documents(
        create_corpus_df(spark, rows),
        resolve_tokenizer_path(),
        64,
        7,
        group_bytes=group_bytes,
    )
    chunks = packed_df.collect()
    assert sort_rows(
        (c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks
    ) == sort_rows(
        chunk
        for doc_id, text, *_ in rows
        for chunk in split_document(doc_id, text, 64, 7)
    )
    assert packing_efficiency(chunks, 64) > 0.98
    assert (len({chunk.sequence_id >> 32 for chunk in chunks}) > 5) == (
        group_bytes == 30_000
    )


def test_duplicates_are_distributed_across_packing_groups(spark, monkeypatch):
    monkeypatch.setattr(lots, "LOT_ROWS", 8)
    docs_df = create_corpus_df(spark, ROWS + [row(None, "the same few words")] * 2000)
    chunks = pack_documents(
        docs_df, resolve_tokenizer_path(), 64, 0, group_bytes=20_000
    ).collect()
    duplicates_per_group = Counter(
        chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id is None
    )
    assert (
        duplicates_per_group.total() == 2000
        and max(duplicates_per_group.values()) < 400
    )
    assert packing_efficiency(chunks, 64) > 0.9


def test_packing_is_first_fit_decreasing_regardless_of_partitioning(spark):
    def pack_and_collect(docs_df):
        packed_df = pack_documents(docs_df, resolve_tokenizer_path(), 64, 0, payload={})
        return collect_sorted_rows(
            packed_df.select("sequence_id", "offset", "length", "doc_id", "start")
        )

    baseline = pack_and_collect(create_corpus_df(spark, ROWS))
    assert (
        pack_and_collect(create_corpus_df(spark, ROWS[::-1]).repartition(3)) == baseline
    )
    lengths = sorted((chunk[2] for chunk in baseline), reverse=True)
    assert [chunk[:3] for chunk in baseline] == sorted(
        zip(*pack_first_fit(lengths, 64), lengths)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    texts = ["a b c d e f g", "a b c d e", "a b c d"]
    packed_df = pack_documents(
        create_corpus_df(spark, documents(texts)), resolve_tokenizer_path(), 12, 0
    )
    sequences = collect_sorted_rows(build_sequences(packed_df, 12, padding_id=9))
    long_ids, medium_ids, short_ids = ([*encode(text).ids, 0] for text in texts)
    assert [
        (offsets, np.frombuffer(ids, "<u4").tolist()) for *_, offsets, ids in sequences
    ] == [
        ([0], long_ids),
        ([0, 6], medium_ids + short_ids + [9]),
    ]


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(
        create_corpus_df(spark, []), resolve_tokenizer_path(), 64, 0
    ).isEmpty()


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert packing_efficiency(chunks, 1024) > 0.98
    assert sorted(
        (c.doc_id, c.start, c.doc_tokens, c.ids_crc32) for c in chunks
    ) == sorted(
        (*metadata, zlib.crc32(ids))
        for doc in read_table_rows(sample_dir, "documents")
        for *metadata, ids in split_document(doc["doc_id"], doc["text"], 1024, 0)
    )
