"""Queries that prepare training data and evaluate the baseline that models must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import evaluation, sampling
from starsift.operators.reviews import prepare_training_rows, filter_usable_reviews
from starsift.session import scratch_folder
from starsift.sources.tables import read_table, load_table_into_lake


def labelled_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the lake's latest day partition and return it as labelled training rows."""
    lake = load_table_into_lake(spark, data_dir, scratch_folder(spark, "lake"))
    labelled_df = sampling.with_label(
        prepare_training_rows(lake.read(lake.days()[-1:]))
    )
    return sampling.split_by_rating(labelled_df).select(
        "review_id", "arrival_day", "rating", "content", "label", "side"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable review a role in a random 70/30 train/test split."""
    return sampling.train_test_split(
        _read_usable_reviews(spark, data_dir).select("review_id", "rating")
    )


def rebalance_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all negative reviews and randomly downsample the rest to a third."""
    rebalanced_df = sampling.rebalance(
        _read_usable_reviews(spark, data_dir).select("review_id", "rating", "content")
    )
    return sampling.split_by_rating(rebalanced_df)


def keyed_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable review's label and role, determined only by its id and rating."""
    assigned_df = sampling.assign_roles(
        sampling.with_label(_read_usable_reviews(spark, data_dir))
    )
    return assigned_df.select("review_id", "label", "role")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per rating before and after rebalancing."""
    return sampling.class_counts(
        sampling.assign_roles(_read_usable_reviews(spark, data_dir))
    )


def evaluate_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for a baseline that predicts only from a product's earlier ratings."""
    scores = evaluation.compute_baseline_scores(_read_usable_reviews(spark, data_dir))
    return evaluation.evaluate_counts(scores, by=["arrival_day"])


def _read_usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_reviews(read_table(spark, data_dir, "review_lake"))
