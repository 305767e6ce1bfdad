"""Train the shared encoder for film reviews and titles. Every job resumes from saved weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.ml.contrastive import (
    CHUNKS_PER_SHARD,
    fit_encoder,
    ranking_loss,
    update_encoder,
)
from starsift.ml.encoders import VECTOR_MAP, Encoder
from starsift.ml.store import WeightStore
from starsift.operators import pairs
from starsift.sources.topics import Topic
from starsift.streaming.chunker import Chunker
from starsift.streaming.runner import MicroBatch


def fit_vector_map(messages: DataFrame, store: WeightStore) -> np.ndarray:
    """Train ``VECTOR_MAP`` on all messages with vectors, ignoring their text, and save it."""
    # Use the offset as a unique placeholder text so that any two messages can share a batch.
    text_columns = dict.fromkeys(["anchor", "positive"], F.col("msg_offset"))
    return fit_on_pairs(
        pairs.with_vectors(messages).withColumns(text_columns), VECTOR_MAP, store
    )


def fit_on_pairs(
    text_pairs: DataFrame, encoder: Encoder, store: WeightStore
) -> np.ndarray:
    """Train on all pairs, in batches without duplicate texts, and save the weights."""
    weights = fit_encoder(text_pairs, encoder, store.load())
    store.save(weights)
    return weights


class PairTrainer:
    """Incrementally train an encoder on chunks released by a stream, storing state under ``root``.

    ``VECTOR_MAP`` requires messages with base vectors; ``TEXT_ENCODER`` requires only their text.
    Shards of ``chunks_per_shard`` chunks are trained in parallel, and their weights are averaged
    after each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        chunk_size: int = pairs.CHUNK_SIZE,
        encoder: Encoder = VECTOR_MAP,
        chunks_per_shard: int = CHUNKS_PER_SHARD,
    ):
        self.chunker = Chunker(spark, f"{root}/chunks", chunk_size)
        self.store = WeightStore(spark, f"{root}/weights")
        self._encoder = encoder
        self._chunks_per_shard = chunks_per_shard

    def start(self, source: Topic, interval: str | None = None) -> StreamingQuery:
        return self.chunker.start(source, interval, on_release=self._train)

    def report(self) -> DataFrame:
        """Return each released chunk's schedule and mean batch loss before and after training."""
        released = self.chunker.released()
        untrained = self._encoder.initial_weights()
        trained = self.store.load()
        weights = {
            "base_loss": untrained,
            "final_loss": untrained if trained is None else trained,
        }
        losses = (
            ranking_loss(
                self._batches(released),
                ["chunk_id", "batch_no"],
                self._encoder,
                weights,
            )
            .groupBy("chunk_id")
            .agg(*(F.avg(name).alias(name) for name in weights))
        )
        return pairs.build_training_schedule(released).join(losses, "chunk_id", "left")

    def _train(self, batch: MicroBatch) -> None:
        if not self.store.was_saved_by(batch.key) and not batch.rows.isEmpty():
            saved_weights = self.store.load()
            weights = update_encoder(
                batch.rows, self._encoder, saved_weights, self._chunks_per_shard
            )
            self.store.save(weights, batch.key)

    def _batches(self, released: DataFrame) -> DataFrame:
        valid_pairs = pairs.filter_text_pairs(released).select(
            "chunk_id", "msg_offset", "anchor", "positive", "review_vec", "movie_vec"
        )
        if self._encoder.reads_vectors:
            valid_pairs = pairs.with_vectors(valid_pairs)
        return pairs.assign_distinct_batches(valid_pairs).filter("batch_no IS NOT NULL")
