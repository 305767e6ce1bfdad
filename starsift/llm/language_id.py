"""Language identification using error-correcting output codes.

Each language has a codeword of +1/-1 bits, and each bit has a naive Bayes classifier over character
n-grams that separates the +1 languages from the -1 languages (Dietterich and Bakiri, 1995).
Loss-weighted decoding picks the nearest codeword, weighting each bit by its accuracy for that
language (Escalera, Pujol and Radeva, 2010), so predictions tolerate a few misclassified bits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import Batches, to_code_points
from starsift.llm.corpus import settle, encode_utf8
from starsift.sources.tables import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRIDE = 1 << 15
_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_LANGUAGES = 6
_NGRAM_COUNT_CAP = 64

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``trust`` have shape (languages, bits); ``weights`` is (n-gram buckets, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 4000
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` label of a sample of the rows.

    The hash-based sample has about ``examples_per_language`` rows per language, or all rows of a
    rarer language. N-grams are counted in Spark; one count per language and bucket is collected.
    Rows with a null language or no letters do not contribute.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", encode_utf8().alias("text")
    )
    lang_counts = settle(labelled.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), "count") < examples_per_language
    sample = (
        labelled.join(F.broadcast(lang_counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
    )
    sample = repartition_if_small(settle(sample))

    languages, counts = _count_ngrams(sample)
    code = generate_codewords(len(languages))
    probs = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _NUM_BUCKETS
    pos_probs, neg_probs = (
        probs.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    weights = np.log(pos_probs / neg_probs).astype(np.float32)
    return LanguageModel(
        languages,
        code,
        weights,
        _estimate_bit_reliability(sample, languages, code, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict each row's language using only its full text, without a shuffle.

    Returns per row: ``doc_id``, ``lang_pred``, its ``score`` (0 to 1), the ``runner_up``, and
    ``ambiguous``: whether the top two scores differ by less than ``min_score_gap``.

    A text that is null, empty or has no letters is labelled ``und`` with score 0 and flagged as
    ambiguous, as is every text if the model has no languages. Ties go to the language that sorts
    first. Long texts are processed in bounded chunks. Duplicate rows and null IDs get no special
    handling. Empty input returns no rows. Other columns are ignored.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)
    languages = model.languages
    code = model.code
    reliability = model.trust

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        margins, has_letter = _compute_margins(texts, weights_bc.value)
        can_predict = has_letter & bool(languages)
        # Pad with two zero-score candidates in case the model has fewer than two languages.
        scores = (
            np.pad(decode(margins, code, reliability), ((0, 0), (0, 2)))
            * can_predict[:, None]
        )
        labels = np.array([*languages, None, None], object)
        ranking = np.argsort(-scores, kind="stable")[:, :2]
        best, second = np.take_along_axis(scores, ranking, axis=1).T
        columns = {
            "lang_pred": pa.array(
                np.where(can_predict, labels[ranking[:, 0]], UNDETERMINED), pa.string()
            ),
            "score": pa.array(best),
            "runner_up": pa.array(
                labels[ranking[:, 1]], pa.string(), mask=~can_predict
            ),
            "ambiguous": pa.array((best - second < min_score_gap) | ~can_predict),
        }
        return pa.record_batch(columns).to_struct_array()

    return docs.select("doc_id", predict(encode_utf8()).alias("found")).select(
        "doc_id", "found.*"
    )


def generate_codewords(num_languages: int, num_trials: int = 64) -> np.ndarray:
    """Generate well-separated +1/-1 codewords, one per language, with both signs in every column.

    Uses an exhaustive code for a small number of languages, or the best of several random codes.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.repeat(
        np.resize([1.0, -1.0], num_languages)[:, None], num_bits, axis=1
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(num_trials))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Score each text with a softmax over the codewords' negative weighted logistic losses."""
    losses = np.logaddexp(0, -margins) @ (reliability * (code > 0)).T
    losses += np.logaddexp(0, margins) @ (reliability * (code < 0)).T
    odds = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


def _count_ngrams(sample: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in batches:
            for language, chunks in zip(
                batch["lang"].to_pylist(), _extract_ngram_buckets(batch["text"])
            ):
                for buckets in chunks:
                    np.add.at(totals[language], buckets, 1)
        for language, bucket_counts in totals.items():
            seen_buckets = np.flatnonzero(bucket_counts)
            labels = pa.repeat(language, len(seen_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": seen_buckets,
                    "n": bucket_counts[seen_buckets],
                }
            )

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    table = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, lang_indices = np.unique(table["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts[lang_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    return tuple(languages), counts


def _estimate_bit_reliability(
    sample: DataFrame, languages: tuple[str, ...], code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy on each language, normalized to sum to 1 per language."""
    if not code.size:
        return code
    weights_bc = sample.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("array<double>")
    def predict_signs(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(np.sign(_compute_margins(texts, weights_bc.value)[0])),
            pa.list_(pa.float64()),
        )

    predictions = sample.select(
        "lang", F.posexplode(predict_signs("text")).alias("bit", "sign")
    )
    correct_counts = np.ones_like(code)
    for language, bit, sign, count in (
        predictions.groupBy("lang", "bit", "sign").count().collect()
    ):
        if sign and sign == code[languages.index(language), bit]:
            correct_counts[languages.index(language), bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit log-odds and whether it contains a letter.

    Overlapping n-grams are highly correlated, so their mean is scaled only by the square root of
    their capped count. This keeps a long bilingual text as uncertain as a short one.
    """
    sums = np.zeros((len(texts), weights.shape[1]))
    counts = np.zeros(len(texts))
    for row, chunks in enumerate(_extract_ngram_buckets(texts)):
        for buckets in chunks:
            sums[row] += np.ones(len(buckets), np.float32) @ weights.take(
                buckets, axis=0
            )
            counts[row] += len(buckets)
    scale = np.sqrt(np.minimum(counts, _NGRAM_COUNT_CAP)) / np.maximum(counts, 1)
    return sums * scale[:, None], counts > 0


def _extract_ngram_buckets(texts: pa.Array) -> Iterator[Iterator[np.ndarray]]:
    """Yield the hash buckets of each lowercased text's character n-grams, in chunks."""
    is_letter = np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    for text in texts:
        code_points = to_code_points(
            f" {text.as_py().decode(errors='replace').lower()} "
        )
        letter_mask = is_letter.take(code_points)
        # Collapse each run of non-letters into a single separator, encoded as 0.
        keep_mask = letter_mask | np.concatenate([[True], letter_mask[:-1]])
        yield _hash_ngrams_in_chunks((code_points * letter_mask)[keep_mask])


def _hash_ngrams_in_chunks(code_points: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(code_points) - 1, _STRIDE):
        chunk = code_points[start : start + _STRIDE + _MAX_NGRAM_LENGTH - 1]
        hashes = [(chunk + np.uint32(1)) * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + chunk[length:]) * _HASH_MULTIPLIER)
        yield np.concatenate([values[:_STRIDE] for values in hashes]) >> (
            32 - _BUCKET_BITS
        )
