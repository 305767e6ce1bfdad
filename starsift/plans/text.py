"""Queries over the lake's review text: feature extraction, stop lists and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import trim
from starsift.ml.classifiers import ModelFamily
from starsift.operators import features, stop_lists, vocabulary
from starsift.operators.reviews import clean_reviews, tokenize, filter_usable_reviews
from starsift.sources.tables import get_latest_day, read_table


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per hash bucket for each usable review."""
    return features.term_counts(
        filter_usable_reviews(_read_lake(spark, data_dir)), "review_id"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each hash bucket, using zero for rare buckets."""
    return features.fit_idf(filter_usable_reviews(_read_lake(spark, data_dir)))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for usable reviews, fitting IDF on days before the latest to avoid leakage."""
    reviews = filter_usable_reviews(_read_lake(spark, data_dir))
    train_reviews = reviews.filter(
        F.col("arrival_day") < get_latest_day(spark, data_dir)
    )
    return features.tfidf(reviews, "review_id", features.fit_idf(train_reviews))


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions between distinct tokens at each feature dimension the models use."""
    feature_dims = [*ModelFamily.widths, features.NUM_FEATURES]
    return features.measure_hash_collisions(
        filter_usable_reviews(_read_lake(spark, data_dir)), feature_dims
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single-word stop list entries from each review's tokens."""
    return _apply_stop_list(stop_lists.remove_stop_words, spark, data_dir)


def remove_stop_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all tokens matched by a stop word or phrase from each review."""
    return _apply_stop_list(stop_lists.remove_stop_phrases, spark, data_dir)


def stop_phrase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reviews match each stop list entry and the fraction that are negative."""
    reviews = tokenize(filter_usable_reviews(_read_lake(spark, data_dir)))
    stop_list = read_table(spark, data_dir, "stop_phrases")
    return stop_lists.stop_phrase_impact(reviews, stop_list, "review_id")


def class_term_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the terms that distinguish negative reviews from positive ones."""
    return vocabulary.class_term_contrast(
        filter_usable_reviews(_read_lake(spark, data_dir))
    )


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five review keywords for each product."""
    return vocabulary.product_keywords(
        filter_usable_reviews(_read_lake(spark, data_dir))
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative vocabulary size to help choose the number of hash buckets."""
    return vocabulary.vocabulary_growth(_read_lake(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency terms as stop word candidates and flag those already in the stop list."""
    stop_list = read_table(spark, data_dir, "stop_phrases")
    stop_terms = stop_list.select(
        trim(F.lower("phrase")).alias("term"), F.expr("true AS listed")
    )
    frequent_terms = vocabulary.frequent_terms(_read_lake(spark, data_dir))
    return frequent_terms.join(stop_terms.distinct(), "term", "left").fillna(
        {"listed": False}
    )


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lake", spread=True)


def _apply_stop_list(remove, spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tokenize(clean_reviews(_read_lake(spark, data_dir), required=[]))
    filtered = remove(reviews, read_table(spark, data_dir, "stop_phrases"), "review_id")
    return filtered.select("review_id", "kept_tokens", "removed")
