"""Contrastive training of a shared encoder for reviews and film titles.

Each review is scored against the films in its batch by scaled cosine similarity, with its own film
as the target (in-batch negatives: Henderson et al. 2017, arXiv:1705.00652). Each batch is one step.
Training uses iterative parameter mixing (McDonald, Hall and Mann 2010): each shard of pairs starts
from the same weights with its own optimiser, and Spark averages the updates. Shard assignment
depends only on the data, not on task placement, so the weights are identical on every cluster. Only
the fixed-size weight matrix is broadcast and collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.ml.arrays import from_matrix, inverse_lengths, to_matrix, l2_normalize
from starsift.ml.encoders import VECTOR_MAP, Encoder
from starsift.operators.pairs import (
    BATCH_SIZE,
    EPOCHS,
    pack_padded_batches,
    pack_full_batches,
    has_valid_vectors,
    to_text_tuples,
    warmup_steps,
)
from starsift.session import materialize, shuffle_width

SCALE = 20.0

# Shards are large because averaging many undertrained models makes little progress.
CHUNKS_PER_SHARD = 16
PAIRS_PER_SHARD = 4800

CURVE_LEARNING_RATE = 0.01

# Weight deltas are rounded to multiples of this so that their sum is exact in any order.
_QUANTIZATION_STEP = 2.0**-20

# Sort so that floating-point sums over a batch are bitwise reproducible.
_BATCH_SIDES_SQL = "flatten(sort_array(collect_list(sides))) AS sides"

_CURVE_SCHEMA = "chunk_id bigint, epoch int, steps int, warmup_steps int, loss double"


class TrainingTask(NamedTuple):
    """Interleaved review and film features for full batches, with their training schedule."""

    sides: pa.Array
    epochs: int
    warmup_steps: int


def fit_encoder(
    pairs_df: DataFrame,
    encoder: Encoder,
    weights: np.ndarray | None = None,
    epochs: int = EPOCHS,
    pairs_per_shard: int = PAIRS_PER_SHARD,
) -> np.ndarray:
    """Train on a table of pairs, resuming from ``weights`` if given, and return the new weights.

    Each epoch reshards the pairs by a hash of the epoch and ``msg_offset``. Shards are batched with
    ``pack_padded_batches``, so every pair that can be batched is used in every epoch.
    """
    weights = encoder.initial_weights() if weights is None else weights
    sides = encoder.sides().alias("sides")
    features_df = materialize(
        pairs_df.select("msg_offset", "anchor", "positive", sides)
    )
    num_shards = max(1, math.ceil(features_df.count() / pairs_per_shard))
    for epoch in range(epochs):
        shuffle_key = F.xxhash64(F.lit(epoch), "msg_offset")
        sharded_df = features_df.withColumns(
            {"draw": shuffle_key, "shard": F.pmod(shuffle_key, F.lit(num_shards))}
        )
        weights = _train_and_average(sharded_df, _iter_shuffled_tasks, encoder, weights)
    return weights


def update_encoder(
    chunks_df: DataFrame,
    encoder: Encoder,
    weights: np.ndarray | None = None,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> np.ndarray:
    """Train on the parsed messages of released chunks and return the new weights.

    Each shard processes its chunks in log order, completing a chunk's warm-up and all its epochs
    (see ``build_training_schedule``) before starting the next.
    """
    weights = encoder.initial_weights() if weights is None else weights
    shard = F.expr(f"chunk_id DIV {chunks_per_shard}")
    sharded_df = _prepare_chunk_rows(chunks_df, encoder).withColumn("shard", shard)
    return _train_and_average(sharded_df, chunk_lessons, encoder, weights)


def compute_learning_curves(
    chunks_df: DataFrame, peak_rate: float = CURVE_LEARNING_RATE
) -> DataFrame:
    """Train a separate ``VECTOR_MAP`` per chunk; return ``steps`` and ``loss`` per ``epoch``.

    Uses plain gradient descent with a learning rate that rises to ``peak_rate`` over the chunk's
    ``warmup_steps`` and then decays to zero. The loss is the mean over the chunk's batches, or null
    if it has none. Epoch 0 is the loss before training.
    """

    def compute_curve(chunk: pa.Table) -> pa.Table:
        (task,) = chunk_lessons(chunk)
        epochs = np.arange(task.epochs + 1, dtype=np.int32)
        losses = (
            _run_gradient_descent(task, peak_rate)
            if len(task.sides)
            else [None] * len(epochs)
        )
        return pa.table(
            {
                "chunk_id": pa.repeat(chunk["chunk_id"][0], len(epochs)),
                "epoch": epochs,
                "steps": epochs * (len(task.sides) // (2 * BATCH_SIZE)),
                "warmup_steps": np.full_like(epochs, task.warmup_steps),
                "loss": pa.array(losses, pa.float64()),
            }
        )

    features_df = _prepare_chunk_rows(chunks_df, VECTOR_MAP).repartition(
        shuffle_width(chunks_df), "chunk_id"
    )
    return features_df.groupBy("chunk_id").applyInArrow(compute_curve, _CURVE_SCHEMA)


def chunk_lessons(shard: pa.Table) -> Iterator[TrainingTask]:
    """Yield one training task per chunk. Warm-up is based on all its pairs, usable or not."""
    shard = shard.sort_by("msg_offset")
    for chunk_id in pc.unique(shard["chunk_id"]):
        chunk = shard.filter(pc.equal(shard["chunk_id"], chunk_id))
        usable_pairs = chunk.filter(chunk["usable"])
        sides = _gather_pair_features(
            usable_pairs, pack_full_batches(to_text_tuples(usable_pairs))
        )
        yield TrainingTask(
            sides, EPOCHS, warmup_steps(pc.sum(chunk["is_pair"]).as_py())
        )


def run_adagrad(
    tasks: Iterator[TrainingTask], encoder: Encoder, weights: np.ndarray
) -> int:
    """Update ``weights`` in place, one AdaGrad step per batch per epoch; return the step count."""
    squared_grad_sum = np.full((len(weights), 1), 1e-12)
    total_steps = 0
    for sides, epochs, warmup in tasks:
        for step, (feature_ids, inputs) in enumerate(
            [*_iter_batch_inputs(sides, encoder)] * epochs, start=1
        ):
            pooled = inputs @ weights[feature_ids]
            grad_output = loss_gradient(encoder.head(pooled, weights))
            grad_pooled, grad_head = encoder.head_gradients(
                pooled, weights, grad_output
            )
            rows = np.concatenate(
                [feature_ids, np.arange(len(weights) - len(grad_head), len(weights))]
            )
            gradient = np.concatenate([inputs.T @ grad_pooled, grad_head])
            squared_grad_sum[rows] += (gradient * gradient).mean(axis=1, keepdims=True)
            learning_rate = encoder.learning_rate * min(1.0, step / (warmup + 1))
            weights[rows] -= gradient * (
                learning_rate / np.sqrt(squared_grad_sum[rows])
            )
            total_steps += 1
    return total_steps


def embed(
    df: DataFrame,
    encoder: Encoder,
    weights: np.ndarray,
    text_column: str,
    vector_column: str | None = None,
) -> DataFrame:
    """Add the L2-normalized ``embedding`` of a text or base vector. Zero encodings stay zero."""
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("array<double>")
    def compute_embedding(features: pa.Array) -> pa.Array:
        return from_matrix(
            l2_normalize(encoder.encode(features, broadcast_weights.value))
        )

    return df.withColumn(
        "embedding", compute_embedding(encoder.features(text_column, vector_column))
    )


def ranking_loss(
    batched_df: DataFrame,
    batch_keys: Sequence[str],
    encoder: Encoder = VECTOR_MAP,
    weights: Mapping[str, np.ndarray] | None = None,
) -> DataFrame:
    """Return the ``first_offset`` and loss of each full batch, grouped by ``batch_keys``.

    Each named matrix in ``weights`` produces one loss column. The default is a single ``loss``
    column for the untrained encoder; for ``VECTOR_MAP``, that is the loss of the raw base vectors.
    """
    weights = weights or {"loss": encoder.initial_weights()}
    broadcast_weights = batched_df.sparkSession.sparkContext.broadcast(weights)

    def build_loss_column(name: str) -> Column:
        @F.arrow_udf("double")
        def compute_loss(sides: pa.Array) -> pa.Array:
            vectors = encoder.encode(sides.flatten(), broadcast_weights.value[name])
            return pa.array(
                batch_loss(vectors.reshape(len(sides), -1, vectors.shape[1]))
            )

        return compute_loss("sides")

    batch_features_df = (
        batched_df.withColumn("sides", encoder.sides())
        .groupBy(*batch_keys)
        .agg(F.min("msg_offset").alias("first_offset"), F.expr(_BATCH_SIDES_SQL))
    )
    return batch_features_df.withColumns(
        {name: build_loss_column(name) for name in weights}
    ).drop("sides")


def batch_loss(vectors: np.ndarray) -> np.ndarray:
    """Return the cross-entropy loss of each batch of interleaved review and film vectors."""
    return -np.diagonal(
        _log_probabilities(l2_normalize(vectors)), axis1=-2, axis2=-1
    ).mean(axis=-1)


def loss_gradient(vectors: np.ndarray) -> np.ndarray:
    """Return the gradient of ``batch_loss`` with respect to each batch's vectors."""
    inverse_norms = inverse_lengths(vectors)
    normalized = vectors * inverse_norms
    probabilities = np.exp(_log_probabilities(normalized))
    batch_size = probabilities.shape[-1]
    grad_cosine = (probabilities - np.eye(batch_size)) * (SCALE / batch_size)
    grad_normalized = np.empty_like(normalized)
    grad_normalized[..., 0::2, :] = grad_cosine @ normalized[..., 1::2, :]
    grad_normalized[..., 1::2, :] = (
        grad_cosine.swapaxes(-1, -2) @ normalized[..., 0::2, :]
    )
    return (
        grad_normalized
        - normalized * (grad_normalized * normalized).sum(axis=-1, keepdims=True)
    ) * inverse_norms


def _log_probabilities(normalized: np.ndarray) -> np.ndarray:
    """Return the log-softmax over films (columns) for each review (row)."""
    logits = (
        SCALE * normalized[..., 0::2, :] @ normalized[..., 1::2, :].swapaxes(-1, -2)
    )
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _prepare_chunk_rows(chunks_df: DataFrame, encoder: Encoder) -> DataFrame:
    is_usable = (
        F.col("is_pair") & has_valid_vectors()
        if encoder.reads_vectors
        else F.col("is_pair")
    )
    columns = ["chunk_id", "msg_offset", "anchor", "positive", "is_pair"]
    return chunks_df.select(
        *columns, is_usable.alias("usable"), encoder.sides().alias("sides")
    )


def _iter_shuffled_tasks(shard: pa.Table) -> Iterator[TrainingTask]:
    shard = shard.sort_by([("draw", "ascending"), ("msg_offset", "ascending")])
    sides = _gather_pair_features(shard, pack_padded_batches(to_text_tuples(shard)))
    yield TrainingTask(sides, 1, warmup_steps(len(shard), epochs=1))


def _gather_pair_features(pairs: pa.Table, batches: list[list[int]]) -> pa.Array:
    return (
        pairs["sides"]
        .combine_chunks()
        .take(np.array(batches, np.int64).ravel())
        .flatten()
    )


def _train_and_average(
    sharded_df: DataFrame,
    iter_tasks: Callable[[pa.Table], Iterator[TrainingTask]],
    encoder: Encoder,
    weights: np.ndarray,
) -> np.ndarray:
    """Train each shard independently and return the weights with the averaged deltas applied.

    Each feature's delta is averaged over the shards that updated it, weighted by their step counts.
    """
    broadcast_weights = sharded_df.sparkSession.sparkContext.broadcast(weights)
    delta_columns = [f"d{index}" for index in range(weights.shape[1])]

    def train_shard(shard: pa.Table) -> pa.Table:
        local_weights = broadcast_weights.value.copy()
        steps = run_adagrad(iter_tasks(shard), encoder, local_weights)
        feature_ids = np.flatnonzero(
            (local_weights != broadcast_weights.value).any(axis=1)
        )
        delta = (
            np.round(
                (local_weights - broadcast_weights.value)[feature_ids]
                * steps
                / _QUANTIZATION_STEP
            )
            * _QUANTIZATION_STEP
        )
        columns = [feature_ids, np.full(len(feature_ids), steps), *delta.T]
        return pa.table(columns, ["feature", "steps", *delta_columns])

    schema = ", ".join(
        ["feature bigint, steps bigint", *(f"{name} double" for name in delta_columns)]
    )
    shards = sharded_df.repartition(shuffle_width(sharded_df), "shard").groupBy("shard")
    totals_df = (
        shards.applyInArrow(train_shard, schema)
        .groupBy("feature")
        .sum("steps", *delta_columns)
    )
    feature_ids, steps, *deltas = map(np.asarray, totals_df.toArrow().columns)
    broadcast_weights.destroy()
    averaged_weights = weights.copy()
    averaged_weights[feature_ids] += np.column_stack(deltas) / steps[:, None]
    return averaged_weights


def _iter_batch_inputs(
    sides: pa.Array, encoder: Encoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's active feature IDs and a dense text-by-feature matrix of their values."""
    if not len(sides):
        return
    rows, ids, values = encoder.entries(sides)
    num_texts = 2 * BATCH_SIZE
    for start in range(0, len(sides), num_texts):
        span = slice(*np.searchsorted(rows, [start, start + num_texts]))
        feature_ids, column_indices = np.unique(ids[span], return_inverse=True)
        flat_indices = (rows[span] - start) * len(feature_ids) + column_indices
        yield feature_ids, np.bincount(
            flat_indices, values[span], num_texts * len(feature_ids)
        ).reshape(num_texts, len(feature_ids))


def _run_gradient_descent(task: TrainingTask, peak_rate: float) -> list[float]:
    """Train a linear map from the identity; return the mean loss initially and after each epoch."""
    weights = VECTOR_MAP.initial_weights()
    batches = to_matrix(task.sides).reshape(-1, 2 * BATCH_SIZE, len(weights))
    total_steps = task.epochs * len(batches)
    warmup = task.warmup_steps
    losses = [batch_loss(batches @ weights).mean()]
    for epoch in range(task.epochs):
        for step, batch in enumerate(batches, start=epoch * len(batches)):
            lr_factor = (
                step / warmup
                if step < warmup
                else (total_steps - step) / (total_steps - warmup)
            )
            weights -= peak_rate * lr_factor * batch.T @ loss_gradient(batch @ weights)
        losses.append(batch_loss(batches @ weights).mean())
    return losses
