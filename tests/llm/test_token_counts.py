"""Tests for the encoder and per-section token counts against the tokenizer's IDs and offsets."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm import queries, tokens
from starsift.llm.token_counts import (
    BoundaryRule,
    count_tokens,
    concat_fields_with_sections,
    outline,
)
from starsift.llm.tokens import ByteLevelEncoder, resolve_tokenizer_path
from tests.llm.brute_force import encode
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, documents
from tests.support import (
    create_df,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t  \x85\x1c'.!7aZé字\U0001f600",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(Path(resolve_tokenizer_path()).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_cached_encoding_matches_full_text_tokenization(encoder, texts):
    column = pa.array([text.encode() for text in texts], pa.binary())
    (ids, bounds), (starts, stops) = encoder.ids(column), encoder.spans(column)
    char_offset = 0
    for text, start, stop in zip(texts, bounds, bounds[1:]):
        assert ids[start:stop].tolist() == encode(text).ids
        spans = zip(starts[start:stop] - char_offset, stops[start:stop] - char_offset)
        assert list(spans) == encode(text).offsets
        char_offset += len(text)


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for _, text, *_ in EDGE_CASE_ROWS[1:] * 2:
        assert encoder.ids(pa.array([text.encode()]))[0].tolist() == encode(text).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rule", BoundaryRule)
def test_overlapping_section_counts_follow_boundary_rule(spark, rule, name):
    texts = ["Unbelievable thoughts. Ünï 字\U0001f600!\n\nThe end", "", "x"]
    section_bounds = [
        (start, start + size) for start in range(0, 40, 3) for size in (0, 1, 2, 11)
    ]
    rows = [
        (n, text, [("part", *bounds) for bounds in section_bounds])
        for n, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, stop: int>>"
    counts_df = count_tokens(
        create_df(spark, schema, rows),
        F.col("parts"),
        resolve_tokenizer_path(name),
        rule,
    )

    expected = []
    for doc_id, text in enumerate(texts):
        spans = [range(*span) for span in encode(text, name).offsets]
        for section_index, (start, stop) in enumerate(section_bounds):
            section = range(start, stop)
            anchors = [
                {"first": s[0], "middle": s[len(s) // 2], "last": s[-1]} for s in spans
            ]
            token_count = sum(anchor[rule.value] in section for anchor in anchors)
            crossing_count = sum(
                0 < len(set(span) & set(section)) < len(span) for span in spans
            )
            expected.append(
                (doc_id, section_index, token_count, crossing_count, len(spans))
            )
    assert collect_sorted_rows(counts_df.drop("section", "start", "stop")) == expected


def test_outline_counts_sum_to_document_total_for_edge_cases(spark):
    counts_df = count_tokens(
        create_corpus_df(spark, EDGE_CASE_ROWS), outline(), resolve_tokenizer_path()
    )
    assert "Exchange" not in physical_plan(counts_df)
    rows = counts_df.collect()
    totals = [
        (rows[i].doc_id, sum(r.tokens for r in rows[i : i + 3]))
        for i in range(0, 39, 3)
    ]
    assert sort_rows(totals) == sort_rows(
        (row[0], len(encode(row[1]).ids)) for row in EDGE_CASE_ROWS
    )


def test_outline_splits_lead_body_and_footer(spark):
    docs_df = create_corpus_df(
        spark, documents(["One. Two\nthree\nBye", "No end", "a\n"])
    )
    sections_df = docs_df.select("doc_id", F.posexplode(outline()), "text")
    section_text_df = sections_df.selectExpr(
        "doc_id", "pos", "substr(text, col.start + 1, col.stop - col.start)"
    )
    assert [row[2] for row in collect_sorted_rows(section_text_df)] == [
        *("One. ", "Two\nthree\n", "Bye"),
        *("No end", "", ""),
        *("a\n", "", ""),
    ]


def test_field_tokens_are_counted_in_concatenated_text(spark):
    rows = [(1, "Big", "news"), (2, None, "")]
    pages_df = create_df(spark, "doc_id int, title string, body string", rows)
    text, sections = concat_fields_with_sections(["title", "body"], " ")
    counts_df = count_tokens(pages_df, sections, resolve_tokenizer_path(), text=text)
    assert collect_sorted_rows(
        counts_df.select("doc_id", "section", "tokens", "crossing_tokens")
    ) == [
        (1, "body", 1, 1),
        (1, "title", 1, 1),
        (2, "body", 0, 0),
        (2, "title", 1, 0),
    ]


def test_missing_and_invalid_bounds_are_clamped(spark):
    section_cases = [
        None,
        [],
        [None],
        [("a", None, 99)],
        [("b", -4, None)],
        [("c", 5, 2)],
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, stop: int>>"
    docs_df = create_df(
        spark,
        schema,
        [(n, "one two", sections) for n, sections in enumerate(section_cases)],
    )
    counts_df = count_tokens(docs_df, F.col("parts"), resolve_tokenizer_path())
    assert collect_sorted_rows(
        counts_df.select("doc_id", "start", "stop", "tokens")
    ) == [
        *((n, 0, 7, 2) for n in range(5)),
        (5, 5, 5, 0),
    ]


def test_empty_table_returns_no_counts(spark):
    assert count_tokens(
        create_corpus_df(spark, []), outline(), resolve_tokenizer_path()
    ).isEmpty()


def test_sample_corpus_counts_match_tokenizer(spark, sample_dir):
    counts_df = (
        queries.section_token_counts(spark, sample_dir).groupBy("doc_id").sum("tokens")
    )
    sample_docs = read_table_rows(sample_dir, "documents")
    assert collect_sorted_rows(counts_df) == sorted(
        (doc["doc_id"], len(encode(doc["text"]))) for doc in sample_docs
    )
