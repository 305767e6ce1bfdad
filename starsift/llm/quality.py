"""A quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is linear in a few statistics of its full text, and the probability that one
document is preferred to another is the logistic function of the difference in their strengths.
Strengths are only defined up to a constant, so the threshold is a quantile of the corpus strengths.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import sizes_to_offsets
from starsift.llm.corpus import to_keyed_rows, row_key, settle, encode_utf8
from starsift.sources.folders import create_literal_df

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
)
_NUM_FEATURES = 2 * (len(_BYTE_CLASSES) + 4) + 3

# Smoothing terms added to ratio denominators, so that very short texts do not get extreme values.
_PRIOR_BYTES, _PRIOR_WORDS = 32, 8

# Strengths are clipped and quantized, so exact quantiles can be computed from a small histogram.
_LIMIT, _STEPS_PER_UNIT = 64, 1024


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column | str = "text") -> Column:
        """Compute the strength of the full text. Null, empty and blank texts get the minimum."""

        @F.arrow_udf("double")
        def compute_strengths(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            raw = ((features - self.centre) * self.weights).sum(axis=1)
            clipped = np.where(
                features.any(axis=1), np.clip(raw, -_LIMIT, _LIMIT), -_LIMIT
            )
            return pa.array(np.round(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT)

        return compute_strengths(encode_utf8(text))


@dataclass(frozen=True)
class GradingResult:
    """A fitted ranker, the ``doc_id`` and ``strength`` of every graded row, and the threshold.

    ``rejected`` holds the ``key`` of each row below the ``pass_mark`` threshold.
    """

    ranker: QualityRanker
    strengths: DataFrame
    pass_mark: float
    rejected: DataFrame

    def scores(self, passing_score: float = 0.5) -> DataFrame:
        """Add a ``score`` between 0 and 1 that equals ``passing_score`` at the threshold."""
        shift = math.log(passing_score / (1 - passing_score)) - self.pass_mark
        return self.strengths.withColumn(
            "score", 1 / (1 + F.exp(-(F.col("strength") + shift)))
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that meet the threshold, with all their columns. No text is shuffled."""
        return docs.filter(self.ranker.strength() >= self.pass_mark)

    def without_rejected(self, graded: DataFrame) -> DataFrame:
        """Return the same result as ``accepted`` for already graded rows, without rescoring them."""
        rejected_keys = settle(self.rejected.distinct())
        return (
            to_keyed_rows(graded)
            .join(rejected_keys, "key", "left_anti")
            .select("row.*")
        )


def grade_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    examples_per_label: int = 4000,
) -> GradingResult:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality`` 0 or 1) and grade every row.

    The ranker is trained on at most ``examples_per_label`` documents per label. The threshold is
    the ``reject_share`` quantile of the strengths of all rows. By default, it is the quantile that
    misclassifies the fewest labelled rows.

    Strength depends only on the full text, so duplicate rows and other ties pass or fail together,
    and null ids are graded like any other. Null, empty and blank texts rank last. Null labels are
    ignored. If either class is missing, no model can be fitted and all other texts tie: they pass
    unless every label is 0. Empty input returns no rows. Other columns are ignored.
    """
    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    ranker = fit_ranker(docs, sample_preference_pairs(docs, labels, examples_per_label))
    strength = ranker.strength().alias("strength")
    graded = settle(docs.select("doc_id", strength, row_key().alias("key")))
    strengths = graded.drop("key")
    if reject_share is None:
        reject_share = tune_reject_share(strengths, labels)
    threshold = strength_quantile(strengths, reject_share)
    return GradingResult(
        ranker,
        strengths,
        threshold,
        graded.filter(F.col("strength") < threshold).select("key"),
    )


def sample_preference_pairs(
    docs: DataFrame, labels: DataFrame, examples_per_label: int, rivals: int = 8
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs, a few per id, from a bounded hash sample per label."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")

    def sample_ids(quality: int) -> list[int]:
        ids = matched_labels.filter(F.col("quality") == quality).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        return [row.doc_id for row in ids.limit(examples_per_label).collect()]

    positives = sample_ids(1)
    negatives = sample_ids(0)
    indices = range(
        max(len(positives), len(negatives)) if positives and negatives else 0
    )
    pairs = {
        (positives[n % len(positives)], negatives[(n + k) % len(negatives)])
        for n in indices
        for k in range(rivals)
    }
    return create_literal_df(
        docs.sparkSession, "better long, worse long", sorted(pairs)
    )


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 50_000, penalty: float = 1e-4
) -> QualityRanker:
    """Minimise the logistic loss on the feature differences of at most ``max_pairs`` pairs.

    ``pairs`` has the id columns ``better`` and ``worse``. Pairs with an id missing from ``docs``
    are skipped. If no pairs remain, all weights are 0.
    """
    sampled_pairs = pairs.select("better", "worse").orderBy(
        F.xxhash64("better", "worse"), "better"
    )
    sampled_pairs = sampled_pairs.limit(max_pairs).collect()
    id_rows = [
        (doc_id,) for doc_id in {doc_id for pair in sampled_pairs for doc_id in pair}
    ]
    sampled_ids = F.broadcast(
        create_literal_df(docs.sparkSession, "doc_id long", id_rows)
    )

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    examples = docs.join(sampled_ids, "doc_id").select(
        "doc_id", compute_features(encode_utf8()).alias("features")
    )
    features = dict(examples.groupBy("doc_id").agg(F.min("features")).collect())
    valid_pairs = [
        pair
        for pair in sampled_pairs
        if pair.better in features and pair.worse in features
    ]
    if not valid_pairs:
        return QualityRanker(np.zeros(_NUM_FEATURES), np.zeros(_NUM_FEATURES))
    better, worse = (
        np.array([features[doc_id] for doc_id in doc_ids])
        for doc_ids in zip(*valid_pairs)
    )
    all_features = np.concatenate([better, worse])
    std = np.maximum(all_features.std(axis=0), 0.01)
    return QualityRanker(
        fit_bradley_terry((better - worse) / std, penalty) / std,
        all_features.mean(axis=0),
    )


def fit_bradley_terry(
    differences: np.ndarray, penalty: float, max_steps: int = 100
) -> np.ndarray:
    """Fit weights that minimise the mean logistic loss with an L2 penalty, by Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(max_steps):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.abs(step).max() < 1e-9:
            break
    return weights


def strength_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the midpoint between adjacent strengths that splits rows closest to ``quantile``."""
    values, counts = _histogram(strengths, F.count("*"))
    if not len(values):
        return 0.0
    cumulative_counts = sizes_to_offsets(counts)
    split_index = np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
    padded_values = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    return float(padded_values[split_index : split_index + 2].mean())


def tune_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of lowest-strength rows to reject that minimises errors on ``labels``.

    Ties are broken in favour of the split with the widest gap between adjacent strengths.
    """
    values, counts = _histogram(strengths, F.count("*"))
    labelled_values, error_deltas = _histogram(
        strengths.join(labels, "doc_id"), F.sum(2 * F.col("quality") - 1)
    )
    if not len(labelled_values):
        return 0.0
    errors = sizes_to_offsets(error_deltas)[
        np.searchsorted(labelled_values, np.append(values, np.inf))
    ]
    gaps = np.diff(values, prepend=values[0], append=values[-1])
    split_index = np.where(errors == errors.min(), gaps, -1).argmax()
    return float(sizes_to_offsets(counts)[split_index] / counts.sum())


def _histogram(strengths: DataFrame, agg_expr: Column) -> tuple[np.ndarray, np.ndarray]:
    table = (
        strengths.groupBy("strength")
        .agg(agg_expr.alias("n"))
        .toArrow()
        .sort_by("strength")
    )
    return table["strength"].to_numpy(), table["n"].to_numpy()


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text. Texts with no words get all zeros."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
        np.int64,
    )
    features = np.zeros((len(texts), _NUM_FEATURES))
    for row, value in enumerate(texts):
        text = value.as_py()
        if words := text.split():
            lines = text.splitlines()
            word_counts = Counter(words)
            byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            num_bytes = len(text) + _PRIOR_BYTES
            num_words = len(words) + _PRIOR_WORDS
            repetition_ratios = [
                (len(words) - len(word_counts)) / num_words,
                (max(word_counts.values()) - 1) / num_words,
                sum(map(operator.eq, words, words[1:])) / num_words,
                (sum(map(len, lines)) - sum(map(len, set(lines)))) / num_bytes,
            ]
            ratios = np.concatenate(
                [class_masks @ byte_counts / num_bytes, repetition_ratios]
            )
            log_lengths = np.log(
                [num_words, num_bytes / num_words, num_words / len(lines)]
            )
            features[row] = np.concatenate([ratios, np.sqrt(ratios), log_lengths])
    return features
