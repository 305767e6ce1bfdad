"""Tests for tokenization, feature hashing, stop lists and vocabulary reports."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from starsift.functions import text
from starsift.operators import features, skew, stop_lists
from starsift.operators.reviews import tokenize
from tests import brute_force
from tests.support import assert_same_rows, create_df, sort_rows, collect_sorted_rows

REVIEW_SCHEMA = "review_id bigint, product_key string, arrival_day string, rating int, content string"
STOP_LIST = [
    "a",
    " A ",
    "b  c",
    "C D E",
    "d e",
    "é É",
    "a a a a a",
    "never seen",
    "",
    " \t",
]


def make_random_reviews(count=120):
    rng = random.Random(5)
    words = ["a", "A", "b", "c", "d", "e", "e,", "É", "", "f\u00a0g"]
    texts = [" ".join(rng.choices(words, k=rng.randint(2, 30))) for _ in range(count)]
    return [
        (
            n,
            rng.choice(["p", "p", "q", None]),
            f"day{n % 3}",
            rng.randint(1, 5),
            content,
        )
        for n, content in enumerate([*texts, " ", "b", "c d", "b c d e", "a " * 7])
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aÉİ,😡\u00a0\u0301 \t\n\x0b\f\r", max_size=8), min_size=20, max_size=50
    )
)
def test_tokens_match_mllib_tokenizer_used_by_saved_models(spark, texts):
    df = create_df(spark, "n int, content string", enumerate(texts))
    expected = (
        Tokenizer(inputCol="content", outputCol="tokens")
        .transform(df)
        .select("n", "tokens")
    )
    actual = collect_sorted_rows(df.select("n", text.tokens("content")))
    assert (
        actual
        == collect_sorted_rows(expected)
        == list(enumerate(map(brute_force.tokens, texts)))
    )


def test_words_split_on_unicode_whitespace(spark):
    df = create_df(spark, "t string", [("\u00a0a  b\u2003c,\x1c\n",)])
    row = df.select(
        text.word_count("t"), text.normalize_whitespace("t"), text.normalize_words("t")
    ).first()
    assert row == (3, "a b c,", ["a", "b", "c"])


def test_hash_buckets_use_standard_murmur3(spark):
    df = create_df(spark, "n int, content string", [(1, "a GOOD good tốt"), (2, " \t")])
    assert collect_sorted_rows(features.term_counts(df, "n")) == [
        (1, 6168, 2),
        (1, 6467, 1),
        (1, 8202, 1),
    ]


def test_tfidf_matches_mllib(spark):
    df = create_df(spark, REVIEW_SCHEMA, make_random_reviews(12))
    hasher = HashingTF(inputCol="words_token", outputCol="tf", numFeatures=50)
    hashed = hasher.transform(tokenize(df))
    model = IDF(inputCol="tf", outputCol="weights", minDocFreq=10).fit(hashed)
    doc_freq = IDF(inputCol="tf", outputCol="weights").fit(hashed).docFreq

    idf = features.fit_idf(df, 50, min_doc_freq=10)
    assert_same_rows(
        collect_sorted_rows(idf), list(zip(range(50), doc_freq, map(float, model.idf)))
    )
    expected = [
        (row.review_id, int(bucket), float(row.weights[int(bucket)]))
        for row in model.transform(hashed).collect()
        for bucket in row.tf.indices
    ]
    assert {weight == 0 for _, _, weight in expected} == {True, False}
    assert_same_rows(
        collect_sorted_rows(features.tfidf(df, "review_id", idf, 50)),
        sort_rows(expected),
    )


@pytest.mark.parametrize("shipped_entries", [100, 1], ids=["shipped", "joined"])
def test_stop_lists_match_brute_force(spark, monkeypatch, shipped_entries):
    monkeypatch.setattr(stop_lists, "MAX_SHIPPED_ENTRIES", shipped_entries)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    rows = make_random_reviews()
    entries = {tuple(brute_force.terms(phrase)) for phrase in STOP_LIST} - {()}

    def find_match_starts(entry, tokens):
        return [
            i for i in range(len(tokens)) if tuple(tokens[i : i + len(entry)]) == entry
        ]

    def remove_matches(stop_entries):
        for review_id, *_, content in rows:
            tokens = brute_force.tokens(content)
            spans = [
                range(i, i + len(entry))
                for entry in stop_entries
                for i in find_match_starts(entry, tokens)
            ]
            removed_indices = set().union(*spans)
            yield review_id, [
                token for i, token in enumerate(tokens) if i not in removed_indices
            ], len(removed_indices)

    def compute_impact(entry):
        negative_flags = [
            row[3] < 3
            for row in rows
            if find_match_starts(entry, brute_force.tokens(row[4]))
        ]
        return (
            " ".join(entry),
            len(negative_flags),
            sum(negative_flags),
            sum(negative_flags) / len(negative_flags) if negative_flags else None,
        )

    def run_operator(operator):
        stop_list = create_df(spark, "stop_phrases", zip(STOP_LIST))
        return operator(
            tokenize(create_df(spark, REVIEW_SCHEMA, rows)), stop_list, "review_id"
        )

    output_cols = ["review_id", "kept_tokens", "removed"]
    assert collect_sorted_rows(
        run_operator(stop_lists.remove_stop_phrases).select(*output_cols)
    ) == list(remove_matches(entries))
    assert collect_sorted_rows(
        run_operator(stop_lists.remove_stop_words).select(*output_cols)
    ) == list(remove_matches({("a",)}))
    assert collect_sorted_rows(
        run_operator(stop_lists.stop_phrase_impact)
    ) == sort_rows(map(compute_impact, entries))


def test_builtin_stop_list_matches_mllib(spark):
    rows = [(1, "The box  is NOT the box, I'd say")]
    reviews = tokenize(create_df(spark, "n int, content string", rows))
    actual = stop_lists.remove_stop_words(
        reviews, stop_lists.load_builtin_stop_list(spark), "n"
    )
    expected = StopWordsRemover(
        inputCol="words_token", outputCol="kept_tokens"
    ).transform(reviews)
    assert (
        actual.first().kept_tokens
        == expected.first().kept_tokens
        == ["box", "", "box,", "say"]
    )


def test_empty_stop_list_removes_nothing(spark):
    rows = [(1, 1, "a  b"), (2, 1, None)]
    reviews = tokenize(create_df(spark, "n int, rating int, content string", rows))
    blank_stop_list = create_df(spark, "stop_phrases", [(" ",)])
    result = stop_lists.remove_stop_phrases(reviews.coalesce(1), blank_stop_list, "n")
    assert collect_sorted_rows(result.select("kept_tokens", "removed")) == [
        (None, None),
        (["a", "", "b"], 0),
    ]
    assert stop_lists.stop_phrase_impact(reviews, blank_stop_list, "n").isEmpty()
