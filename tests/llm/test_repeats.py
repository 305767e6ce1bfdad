"""Test LCP arrays against sorted suffixes and repeated substring search against window counts."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import bwt, queries, repeats
from starsift.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    create_corpus_df,
    documents,
    generate_prose,
)
from tests.support import sort_rows, collect_sorted_rows, read_table_rows


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = find_repeats(
        create_corpus_df(spark, rows), min_length, **options
    ).collect()
    expected = brute_force.find_repeated_spans([row[1] for row in rows], min_length)
    assert sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), r.kept) for r in actual
    ) == (
        sort_rows(
            (row[0], len((row[1] or "").encode()), *result)
            for row, result in zip(rows, expected)
        )
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=90), st.integers(1, 3), st.integers(1, 70))
def test_bounded_lcp_array_matches_sorted_suffixes(pattern, repetitions, limit):
    text = [*pattern * repetitions, 0]
    symbols = np.array(text)
    suffixes = sorted(text[start:] for start in range(len(text)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    bwt_symbols = symbols[bwt.build_suffix_array(symbols, limit) - 1]
    assert bwt.build_bounded_lcp_array(bwt_symbols, limit).tolist() == [0, *expected, 0]


def test_finds_only_repeats_of_at_least_minimum_length(spark):
    at_threshold, below_threshold, within_doc, across_docs = (
        generate_prose(seed, 80) for seed in "abcd"
    )
    texts = [
        f"1{at_threshold[:200]}1",
        f"2{at_threshold[:200]}2",
        f"3{below_threshold[:199]}3",
        f"4{below_threshold[:199]}4",
        f"5{within_doc}6{within_doc}7",
        across_docs[:150],
        across_docs[150:300],
        across_docs[:300],
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        "spam and " * 700,
        EDGE_CASE_ROWS[5][1][100_000:100_400],
    ]
    assert_matches_brute_force(spark, documents(texts) + EDGE_CASE_ROWS, 200)


@pytest.mark.parametrize("length", [1, 24])
def test_hot_anchors_are_split_without_losing_repeats(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("abé", k=size)) for size in (9, 17, 22, 40)] + [
        "a" * 30
    ]
    texts = [
        "".join(
            rng.choice(fragments) + "".join(rng.choices("abé", k=9))
            for _ in range(n % 5)
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, documents([*texts, "z"]), length, block_bytes=300)


def test_removal_preserves_valid_utf8_and_drops_emptied_rows(spark):
    # The two-byte characters around the passage share a byte, so the repeat splits them.
    passage = generate_prose("shared", 60)
    texts = [f"1é{passage}ä1", f"2ũ{passage}ö2", passage, "untouched", "", None]
    docs_df = create_corpus_df(spark, documents(texts))
    deduplicated_df = remove_repeats(docs_df)
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (0, "11"),
        (1, "22"),
        (3, "untouched"),
        (4, ""),
        (5, None),
    ]
    assert_keeps_columns(deduplicated_df, docs_df)


def test_empty_input_produces_no_repeats(spark):
    assert find_repeats(create_corpus_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    sample_docs = read_table_rows(sample_dir, "documents")
    expected = []
    for doc, (spans, remaining_bytes) in zip(
        sample_docs,
        brute_force.find_repeated_spans([d["text"] for d in sample_docs], 200),
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(remaining_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, sample_dir)
    ) == sorted(expected)


def test_search_skips_anchors_with_only_duplicated_segments(monkeypatch):
    searched_data = []
    original_search = repeats.repeated_starts

    def search_spy(data, bounds, length):
        searched_data.append(bytes(data))
        return original_search(data, bounds, length)

    monkeypatch.setattr(repeats, "repeated_starts", search_spy)
    segments = {
        "anchor": [1, 2, 2],
        "copies": [2, 3, 1],
        "text": [b"wxyz", b"abcd", b"bcde"],
    }
    is_repeated, _ = repeats._flag_repeated_windows(pa.record_batch(segments), 3)
    assert is_repeated.nonzero()[0].tolist() == [0, 1, 4, 5, 8]
    assert searched_data == [b"abcdbcde"]
