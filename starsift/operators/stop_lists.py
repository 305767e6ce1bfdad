"""Remove stop words and stop phrases using a caller-supplied list.

Nothing is removed by default, because standard lists include negations and positive terms that a
sentiment model needs. Use ``stop_phrase_impact`` to find entries that would remove such signal.

An entry matches wherever consecutive tokens of ``words_token`` equal its words, and matches may
overlap. A list within the size limits is sent to the executors to avoid shuffling the reviews:
single words as a literal set in the query plan, phrases in a vectorized Arrow UDF. A larger list
is joined to the reviews' n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.operators.reviews import is_negative
from starsift.operators.skew import salted_join
from starsift.sources.folders import create_literal_df

MAX_SHIPPED_ENTRIES = 20_000
MAX_BROADCAST_ENTRY_CHARS = 200


def load_builtin_stop_list(spark: SparkSession, language: str = "english") -> DataFrame:
    """Load MLlib's default stop words for ``language`` as a DataFrame with a ``phrase`` column."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return create_literal_df(spark, "phrase string", zip(words))


def normalize_stop_list(stop_list: DataFrame) -> DataFrame:
    """Lowercase, single-space and deduplicate ``phrase``, and add its word count as ``words``."""
    return (
        stop_list.select(text.terms("phrase").alias("terms"))
        .selectExpr("concat_ws(' ', terms) AS phrase", "array_size(terms) AS words")
        .filter("words > 0")
        .distinct()
    )


def remove_stop_words(
    tokenized: DataFrame, stop_list: DataFrame, key: str
) -> DataFrame:
    """Remove tokens like ``remove_stop_phrases``, using only the list's single-word entries."""
    entries = normalize_stop_list(stop_list).filter("words = 1")
    words = _collect_if_small(entries)
    if words is None:
        return _remove_by_join(tokenized, entries, key)
    # Parsing one SQL expression is much cheaper than building a literal column per word.
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in words)
    keep_condition = f"token NOT IN ({literals})" if words else "true"
    return _with_kept_tokens(
        tokenized, F.expr(f"filter(words_token, token -> {keep_condition})")
    )


def remove_stop_phrases(
    tokenized: DataFrame, stop_list: DataFrame, key: str
) -> DataFrame:
    """Add ``kept_tokens``, the tokens not part of any match, and the ``removed`` token count."""
    entries = normalize_stop_list(stop_list)
    phrases = _collect_if_small(entries)
    if phrases is None:
        return _remove_by_join(tokenized, entries, key)
    remove_phrases_udf = F.arrow_udf(
        _StopPhraseMatcher(phrases).uncovered, "array<string>"
    )
    return _with_kept_tokens(tokenized, remove_phrases_udf("words_token"))


def stop_phrase_impact(
    tokenized: DataFrame, stop_list: DataFrame, key: str
) -> DataFrame:
    """Count the total and negative reviews matching each entry, including entries with no matches."""
    entries = normalize_stop_list(stop_list)
    labelled = tokenized.withColumn("negative", is_negative())
    if (phrases := _collect_if_small(entries)) is not None:
        find_phrases_udf = F.arrow_udf(
            _StopPhraseMatcher(phrases).phrases_in, "array<string>"
        )
        review_phrases = labelled.select(
            "negative", F.explode(find_phrases_udf("words_token")).alias("phrase")
        )
    else:
        matches = _find_matches_by_join(labelled, entries, key)
        review_phrases = matches.select(key, "negative", "phrase").distinct()
    return (
        review_phrases.unionByName(entries.select("phrase"), allowMissingColumns=True)
        .groupBy("phrase")
        .agg(
            F.count("negative").alias("reviews"),
            F.count_if("negative").alias("negative_reviews"),
        )
        .withColumn("negative_share", F.try_divide("negative_reviews", "reviews"))
    )


def _collect_if_small(entries: DataFrame) -> list[str] | None:
    short_phrase_sql = (
        f"IF(length(phrase) <= {MAX_BROADCAST_ENTRY_CHARS}, phrase, NULL)"
    )
    phrases = [
        row[0]
        for row in entries.selectExpr(short_phrase_sql).take(MAX_SHIPPED_ENTRIES + 1)
    ]
    return phrases if len(phrases) <= MAX_SHIPPED_ENTRIES and all(phrases) else None


def _remove_by_join(tokenized: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    positions_agg = F.expr(
        "flatten(collect_list(sequence(at, at + words - 1))) AS covered"
    )
    matched_positions = (
        _find_matches_by_join(tokenized, entries, key).groupBy(key).agg(positions_agg)
    )
    kept_positions_sql = "array_except(transform(words_token, (token, at) -> at), coalesce(covered, array()))"
    kept_tokens = F.expr(f"transform({kept_positions_sql}, at -> words_token[at])")
    return _with_kept_tokens(
        tokenized.join(matched_positions, key, "left"), kept_tokens
    ).drop("covered")


def _with_kept_tokens(tokenized: DataFrame, kept_tokens: Column) -> DataFrame:
    removed_count = F.expr("size(words_token) - size(kept_tokens)")
    return tokenized.withColumn("kept_tokens", kept_tokens).withColumn(
        "removed", removed_count
    )


def _find_matches_by_join(
    tokenized: DataFrame, entries: DataFrame, key: str
) -> DataFrame:
    """Return one row per match with its ``phrase``, start index ``at`` and length in ``words``."""
    ngrams = (
        tokenized.withColumn("lengths", entries.agg(F.collect_set("words")).scalar())
        .selectExpr("*", "posexplode(words_token) AS (at, token)")
        .withColumn("words", F.explode("lengths"))
        .filter("at + words <= size(words_token)")
        .withColumn(
            "phrase", F.expr("concat_ws(' ', slice(words_token, at + 1, words))")
        )
    )
    return salted_join(ngrams, entries.select("phrase"), "phrase", [key, "at"])


class _StopPhraseMatcher:
    """Vectorized stop phrase matcher for Arrow batches of token lists."""

    def __init__(self, phrases: list[str]):
        prefixes = (
            accumulate(phrase.split(" ")[:-1], "{} {}".format) for phrase in phrases
        )
        self._phrases = pa.array(phrases, pa.string())
        self._beginnings = pa.array(set().union(*prefixes), pa.string())

    def uncovered(self, token_lists: pa.Array) -> pa.Array:
        tokens, row_ids = _flatten(token_lists)
        keep_mask = np.ones(len(tokens), bool)
        for ngram_size, starts, _ in self._matches(tokens, row_ids):
            keep_mask[starts[:, None] + np.arange(ngram_size)] = False
        return _unflatten(tokens.filter(keep_mask), row_ids[keep_mask], token_lists)

    def phrases_in(self, token_lists: pa.Array) -> pa.Array:
        tokens, row_ids = _flatten(token_lists)
        stride = len(self._phrases) + 1
        match_keys = [
            row_ids[starts] * stride + phrase_ids
            for _, starts, phrase_ids in self._matches(tokens, row_ids)
        ]
        matched_row_ids, phrase_ids = np.divmod(
            np.unique(np.concatenate([row_ids[:0], *match_keys])), stride
        )
        return _unflatten(self._phrases.take(phrase_ids), matched_row_ids, token_lists)

    def _matches(
        self, tokens: pa.Array, row_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram size with the start positions and phrase indices of its matches.

        An n-gram is extended one token at a time while it is a prefix of some stop phrase.
        """
        has_next = np.append(row_ids[1:] == row_ids[:-1], False)
        ngrams = tokens
        starts = np.arange(len(tokens))
        ngram_size = 1
        while len(starts):
            phrase_ids = np.asarray(pc.index_in(ngrams, self._phrases).fill_null(-1))
            yield ngram_size, starts[phrase_ids >= 0], phrase_ids[phrase_ids >= 0]
            can_extend = (
                np.asarray(pc.is_in(ngrams, self._beginnings))
                & has_next[starts + ngram_size - 1]
            )
            starts = starts[can_extend]
            ngrams = pc.binary_join_element_wise(
                ngrams.filter(can_extend), tokens.take(starts + ngram_size), " "
            )
            ngram_size += 1


def _flatten(token_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return token_lists.flatten().cast(pa.string()), np.asarray(
        pc.list_parent_indices(token_lists)
    )


def _unflatten(
    values: pa.Array, row_ids: np.ndarray, original_lists: pa.Array
) -> pa.Array:
    offsets = np.searchsorted(row_ids, np.arange(len(original_lists) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values, mask=original_lists.is_null())
