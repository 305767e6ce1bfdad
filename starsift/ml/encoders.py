"""Encoder architectures for contrastive training.

An encoder converts a text or base vector into features and pools their rows of a weight matrix by
weighted sum. The result may pass through a head whose weights are extra rows of the same matrix.
The matrix size depends only on the encoder, never on the training data.
"""

from __future__ import annotations

import unicodedata
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.ml.arrays import to_matrix
from starsift.operators.pairs import VECTOR_SIZE

MAX_PRETRAINED_VALUES = 1 << 24

# A sparse matrix in COO format: (text indices, feature IDs, values), sorted by text index.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Encoder(ABC):
    learning_rate = 0.1
    reads_vectors = False

    @abstractmethod
    def initial_weights(self) -> np.ndarray:
        """Return the weight matrix before training."""

    @abstractmethod
    def features(self, text_column: str, vector_column: str | None) -> Column:
        """Return the input feature column for one side of a pair."""

    @abstractmethod
    def entries(self, features: pa.Array) -> SparseEntries:
        """Convert a ``features`` column to a sparse text-by-feature matrix."""

    def head(self, pooled: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return pooled

    def head_gradients(
        self, pooled: np.ndarray, weights: np.ndarray, grad_output: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the head's input and weights (the last matrix rows)."""
        return grad_output, weights[:0]

    def sides(self) -> Column:
        """Return an array column with the ``features`` of a pair's review and film."""
        review_features = self.features("anchor", "review_vec")
        return F.array(review_features, self.features("positive", "movie_vec"))

    def encode(self, features: pa.Array, weights: np.ndarray) -> np.ndarray:
        rows, ids, values = self.entries(features)
        pooled = [
            np.bincount(rows, column[ids] * values, len(features))
            for column in weights.T
        ]
        return self.head(np.column_stack(pooled).astype(float, copy=False), weights)


class VectorMap(Encoder):
    """A linear map of a base encoder's vectors, initialized to the identity."""

    reads_vectors = True

    def initial_weights(self) -> np.ndarray:
        return np.eye(VECTOR_SIZE)

    def features(self, text_column: str, vector_column: str | None) -> Column:
        return F.col(vector_column)

    def entries(self, features: pa.Array) -> SparseEntries:
        values = to_matrix(features).ravel()
        return *np.divmod(np.arange(len(values)), VECTOR_SIZE), values

    def encode(self, features: pa.Array, weights: np.ndarray) -> np.ndarray:
        return to_matrix(features) @ weights


@dataclass(frozen=True)
class HashedWordEncoder(Encoder):
    """A bag of word embeddings, learned from text alone."""

    buckets: int = 1 << 14
    size: int = 64

    def initial_weights(self) -> np.ndarray:
        return np.random.default_rng(0).normal(0.0, 0.1, (self.buckets, self.size))

    def features(self, text_column: str, vector_column: str | None) -> Column:
        words = F.array_distinct(text.normalize_words(text_column))
        return F.transform(
            words, lambda word: F.pmod(F.hash(word), F.lit(self.buckets))
        )

    def entries(self, features: pa.Array) -> SparseEntries:
        """Return sparse entries with each text's word weights scaled to unit L2 norm."""
        rows = np.asarray(pc.list_parent_indices(features))
        return (
            rows,
            np.asarray(features.flatten()),
            1 / np.sqrt(np.bincount(rows)[rows]),
        )


class SentenceEncoder(Encoder):
    """A pretrained encoder that mean-pools in-vocabulary words and applies a residual tanh layer.

    Words are runs of letters after lowercasing and NFC normalization. The weight matrix stacks the
    word vectors, input weights, output weights and biases; the last three blocks each have one row
    per hidden unit. All of them are fine-tuned during training.
    """

    learning_rate = 0.05

    def __init__(self, vocab_df: DataFrame, units_df: DataFrame):
        """Load tables like ``encoder_vocab`` and ``encoder_units``, after checking their size."""
        sizes_df = vocab_df.select(F.size("vector")).union(
            units_df.select(3 * F.size("in_weights"))
        )
        if (
            sizes_df.toDF("size").agg(F.sum("size")).first()[0] or 0
        ) > MAX_PRETRAINED_VALUES:
            raise ValueError(
                f"the encoder has more than {MAX_PRETRAINED_VALUES} weights"
            )
        vocab = vocab_df.toArrow().sort_by("word")
        layer = units_df.toArrow().sort_by("unit_id")
        columns = [vocab["vector"], layer["in_weights"], layer["out_weights"]]
        weight_blocks = [to_matrix(column) for column in columns if len(column)] or [
            np.zeros((1, 1))
        ]
        biases = np.zeros((len(layer), weight_blocks[0].shape[1]))
        biases[:, 0] = layer["bias"]
        self._words = vocab["word"].combine_chunks()
        self._units = len(layer)
        self._pretrained = np.vstack([*weight_blocks, biases])

    def initial_weights(self) -> np.ndarray:
        return self._pretrained

    def features(self, text_column: str, vector_column: str | None) -> Column:
        return F.coalesce(text_column, F.lit(""))

    def entries(self, features: pa.Array) -> SparseEntries:
        texts = [
            unicodedata.normalize("NFC", raw_text.lower())
            for raw_text in features.to_pylist()
        ]
        words = pc.split_pattern_regex(pa.array(texts, pa.string()), r"\PL+")
        ids = np.asarray(pc.index_in(words.flatten(), self._words).fill_null(-1))
        rows = np.asarray(pc.list_parent_indices(words))[ids >= 0]
        return rows, ids[ids >= 0], 1 / np.bincount(rows)[rows]

    def head(self, pooled: np.ndarray, weights: np.ndarray) -> np.ndarray:
        in_weights, out_weights, biases = self._layer(weights)
        return pooled + np.tanh(pooled @ in_weights.T + biases[:, 0]) @ out_weights

    def head_gradients(
        self, pooled: np.ndarray, weights: np.ndarray, grad_output: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_weights, out_weights, biases = self._layer(weights)
        hidden = np.tanh(pooled @ in_weights.T + biases[:, 0])
        grad_preactivation = grad_output @ out_weights.T * (1 - hidden**2)
        grad_bias = np.zeros_like(biases)
        grad_bias[:, 0] = grad_preactivation.sum(axis=0)
        grad_head = np.vstack(
            [grad_preactivation.T @ pooled, hidden.T @ grad_output, grad_bias]
        )
        return grad_output + grad_preactivation @ in_weights, grad_head

    def _layer(self, weights: np.ndarray) -> np.ndarray:
        return weights[len(weights) - 3 * self._units :].reshape(
            3, self._units, weights.shape[1]
        )


VECTOR_MAP = VectorMap()
TEXT_ENCODER = HashedWordEncoder()
