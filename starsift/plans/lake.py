"""Queries for data lake maintenance and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import ratings, reviews, scraping
from starsift.session import scratch_folder
from starsift.sources.folders import create_literal_df
from starsift.sources.lake import Lake
from starsift.sources.tables import read_table, load_table_into_lake

# Number of appends per daily partition, used to simulate streaming writes before compaction.
_APPENDS_PER_DAY = 3


def merge_topic_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into the lake after checkpoint loss, inserting only missing messages."""
    lake = load_table_into_lake(spark, data_dir, scratch_folder(spark, "lake"))
    messages = read_table(spark, data_dir, "raw_messages", spread=True)
    lake.add_missing(reviews.flatten_reviews(reviews.clean_messages(messages)))

    existing = read_table(spark, data_dir, "review_lake").selectExpr(
        "review_id", "'lake' AS origin"
    )
    merged = lake.read().select(
        "review_id",
        "arrival_day",
        "product_key",
        "review_created_date",
        "rating",
        "content",
    )
    return merged.join(existing, "review_id", "left").fillna({"origin": "topic"})


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate small streaming appends, compact the lake and return per-day statistics."""
    df = read_table(spark, data_dir, "review_lake", spread=True)
    lake = Lake(spark, scratch_folder(spark, "lake"))
    time_bucket = F.expr(
        f"pmod(unix_seconds(arrived_at), 86400) * {_APPENDS_PER_DAY} DIV 86400"
    )
    for bucket in range(_APPENDS_PER_DAY):
        lake.append(df.filter(time_bucket == bucket), rebalance=False)
    files_before = lake.file_counts()
    lake.compact()
    file_counts = [
        (day, files_before[day], count) for day, count in lake.file_counts().items()
    ]

    daily_stats = (
        lake.read()
        .groupBy("arrival_day")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("min(review_id) AS first_id"),
            F.expr("max(review_id) AS last_id"),
            F.expr("coalesce(sum(rating), 0) AS rating_sum"),
            F.expr("coalesce(sum(octet_length(content)), 0) AS content_bytes"),
        )
    )
    schema = "arrival_day string, files_before bigint, files_after bigint"
    return daily_stats.join(
        create_literal_df(spark, schema, file_counts), "arrival_day"
    )


def reviews_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lake's reviews by local creation date."""
    return ratings.aggregate_by_local_day(read_table(spark, data_dir, "review_lake"))


def product_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current ratings per product from the lake and messages not yet archived."""
    return ratings.current_product_ratings(
        read_table(spark, data_dir, "review_lake"),
        reviews.clean_messages(
            read_table(spark, data_dir, "raw_messages", spread=True)
        ),
    )


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's review coverage, ratings and product with most negative reviews."""
    return ratings.aggregate_category_ratings(
        read_table(spark, data_dir, "product_lists"),
        read_table(spark, data_dir, "review_lake"),
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products and reviews under each root, handling cycles and shared children."""
    return ratings.roll_up_category_tree(
        read_table(spark, data_dir, "root_categories"),
        scraping.extract_page_links(
            read_table(spark, data_dir, "category_pages", spread=True)
        ),
        read_table(spark, data_dir, "product_lists"),
        read_table(spark, data_dir, "review_lake"),
    )
