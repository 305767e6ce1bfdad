"""Queries over the film review log: chunking, text pairs and shared encoder training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import pair_training
from starsift.ml import contrastive
from starsift.ml.encoders import TEXT_ENCODER, SentenceEncoder
from starsift.ml.retrieval import rank_true_matches
from starsift.ml.store import WeightStore
from starsift.operators import pairs
from starsift.operators.admission import validate_required_keys
from starsift.operators.numbering import with_position
from starsift.session import materialize, scratch_folder
from starsift.sources.folders import create_literal_df
from starsift.sources.tables import read_table, open_table_as_topic
from starsift.streaming.chunker import Chunker


def require_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each film review has the required keys and list any that are missing."""
    validated = validate_required_keys(_read_pair_messages(spark, data_dir))
    return validated.select("msg_offset", "is_valid", "missing_keys")


def count_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored log into the training chunks that the streaming job would release."""
    return _read_released_chunks(spark, data_dir).select(
        "msg_offset", "chunk_id", "position"
    )


def text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review text and film title of each pair in the released chunks."""
    pairs_df = pairs.filter_text_pairs(_read_released_chunks(spark, data_dir))
    return pairs_df.select("msg_offset", "chunk_id", "anchor", "positive")


def distinct_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk's pairs to batches that contain no duplicate texts."""
    batched = pairs.assign_distinct_batches(text_pairs(spark, data_dir))
    return batched.select("msg_offset", "chunk_id", "batch_no")


def training_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of training and warm-up steps for each released chunk."""
    return pairs.build_training_schedule(_read_released_chunks(spark, data_dir)).drop(
        "last_offset"
    )


def ranking_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base encoder's in-batch ranking loss on consecutive batches of the log."""
    vectors = pairs.with_vectors(read_table(spark, data_dir, "pair_messages"))
    return contrastive.ranking_loss(
        pairs.assign_consecutive_batches(vectors), ["batch_id"]
    )


def pair_retrieval_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each review's ground-truth film among all films using the base encoder's embeddings."""
    pairs_df = pairs.parse_pairs(
        pairs.with_vectors(_read_pair_messages(spark, data_dir))
    ).filter("positive != ''")
    films = pairs_df.groupBy(F.col("positive").alias("movie")).agg(
        F.min_by("movie_vec", "msg_offset").alias("embedding")
    )
    reviews = pairs_df.selectExpr(
        "msg_offset", "positive AS movie", "review_vec AS embedding"
    )
    return rank_true_matches(reviews, films, ties_win=True)


def fit_pair_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a projection matrix that aligns review and film vectors; return one row per weight."""
    store = WeightStore(spark, scratch_folder(spark, "encoder"))
    weights = pair_training.fit_vector_map(
        read_table(spark, data_dir, "pair_messages"), store
    )
    entries = [(*index, weight) for index, weight in np.ndenumerate(weights.T)]
    return create_literal_df(spark, "out_dim int, in_dim int, weight double", entries)


def train_text_pair_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the first 80% of text pairs and rank films for the held-out reviews."""
    pairs_df = _read_text_pairs(spark, data_dir).select(
        "msg_offset", "anchor", "positive"
    )
    numbered = materialize(with_position(pairs_df, "msg_offset"))
    is_train = F.expr("position < 4 * total DIV 5")
    store = WeightStore(spark, scratch_folder(spark, "encoder"))
    weights = pair_training.fit_on_pairs(numbered.filter(is_train), TEXT_ENCODER, store)

    film_pairs = numbered.withColumnRenamed("positive", "movie")
    films = contrastive.embed(
        film_pairs.select("movie").distinct(), TEXT_ENCODER, weights, "movie"
    )
    reviews = contrastive.embed(
        film_pairs.filter(~is_train), TEXT_ENCODER, weights, "anchor"
    )
    return rank_true_matches(reviews, films, ties_win=False)


def fine_tune_pretrained_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune all pretrained sentence encoder weights on all pairs, then embed every review.

    Embeddings are L2-normalized, or null if the encoder produces a zero vector.
    """
    encoder = SentenceEncoder(
        read_table(spark, data_dir, "encoder_vocab"),
        read_table(spark, data_dir, "encoder_units"),
    )
    store = WeightStore(spark, scratch_folder(spark, "encoder"))
    weights = pair_training.fit_on_pairs(
        _read_text_pairs(spark, data_dir), encoder, store
    )

    reviews = pairs.parse_pairs(_read_pair_messages(spark, data_dir)).filter(
        "anchor != ''"
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return contrastive.embed(reviews, encoder, weights, "anchor").select(
        "msg_offset", F.when(is_nonzero, F.col("embedding")).alias("embedding")
    )


def chunk_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each released chunk independently, with warm-up, and report the loss per epoch."""
    return contrastive.compute_learning_curves(_read_released_chunks(spark, data_dir))


def stream_count_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a chunk whenever the buffer exceeds the chunk size; return one row per chunk."""
    root = scratch_folder(spark, "chunks")
    chunker = Chunker(spark, root)
    source = open_table_as_topic(spark, data_dir, "pair_messages").in_ordered_batches(
        f"{root}/topic"
    )
    chunker.start(source).awaitTermination()
    return (
        chunker.released()
        .groupBy("chunk_id")
        .agg(
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("int(count(*)) AS messages"),
            F.expr("max(arrived_at) AS latest_arrival"),
        )
    )


def pair_trainer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the encoder incrementally as chunks are released and report each chunk's losses."""
    root = scratch_folder(spark, "pair-trainer")
    trainer = pair_training.PairTrainer(spark, root)
    source = open_table_as_topic(spark, data_dir, "pair_messages").in_ordered_batches(
        f"{root}/topic"
    )
    trainer.start(source).awaitTermination()
    return trainer.report().drop("steps_per_epoch", "total_steps")


def _read_pair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_messages", spread=True)


def _read_released_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.get_released_chunks(
        pairs.parse_pairs(_read_pair_messages(spark, data_dir)).filter("is_object")
    )


def _read_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.filter_text_pairs(
        pairs.parse_pairs(_read_pair_messages(spark, data_dir))
    )
