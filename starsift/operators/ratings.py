"""Rating aggregations by product, category, root category and day.

Reviews are always aggregated per product before they are joined to the catalogue, so a product
with a large share of all reviews is a single row in every join and cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import urls
from starsift.functions.dates import (
    LOCAL_UTC_OFFSET_HOURS,
    format_date,
    seconds_between,
)
from starsift.operators.catalogue import parse_list_lines
from starsift.operators.graph import category_closure
from starsift.operators.reviews import (
    flatten_reviews,
    is_negative,
    filter_usable_reviews,
)
from starsift.operators.skew import salted_join


def aggregate_product_ratings(reviews: DataFrame) -> DataFrame:
    """Aggregate usable reviews per non-null product key: ``reviews``, ``negative``, ``rating_sum``."""
    return (
        filter_usable_reviews(reviews)
        .filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_negative()).alias("negative"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def current_product_ratings(lake: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Aggregate ratings per product across the lake and the messages not yet archived in it."""
    columns = ["product_key", "rating", "arrived_at"]
    new_reviews = flatten_reviews(clean_messages).join(
        lake.select("review_id"), "review_id", "left_anti"
    )
    return (
        filter_usable_reviews(lake)
        .selectExpr(*columns, "false AS fresh")
        .unionByName(new_reviews.selectExpr(*columns, "true AS fresh"))
        .filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("fresh").alias("fresh_reviews"),
            F.count_if(is_negative()).alias("negative"),
            F.avg("rating").alias("avg_rating"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def aggregate_category_ratings(list_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each category's review coverage, ratings and product with the most negative reviews."""
    listed_products = (
        parse_list_lines(list_lines).select("category", "product_key").distinct()
    )
    worst_product_sql = (
        "min(struct(-negative, product_key)) FILTER (WHERE negative > 0)"
    )
    return (
        salted_join(
            listed_products,
            aggregate_product_ratings(reviews),
            "product_key",
            ["category"],
            "left",
        )
        .groupBy("category")
        .agg(
            F.expr("count(product_key) AS products"),
            F.expr("count(reviews) AS reviewed_products"),
            F.expr("coalesce(sum(reviews), 0) AS reviews"),
            F.expr("coalesce(sum(negative), 0) AS negative"),
            F.expr("sum(rating_sum) / sum(reviews) AS avg_rating"),
            F.expr(f"({worst_product_sql}).product_key AS worst_product"),
        )
    )


def roll_up_category_tree(
    roots: DataFrame, edges: DataFrame, list_lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the categories, products and reviews under each ``root_url``, each once per root."""
    reachable = category_closure(edges, roots.selectExpr("root_url", "root_url AS url"))
    categories_by_root = reachable.select(
        "root_url", urls.extract_category_slug("url").alias("category")
    ).distinct()
    listed_products = (
        parse_list_lines(list_lines).select("category", "product_key").dropna()
    )
    products = (
        salted_join(listed_products, categories_by_root, "category", ["product_key"])
        .select("root_url", "product_key")
        .distinct()
        .join(aggregate_product_ratings(reviews), "product_key", "left")
    )
    return (
        reachable.select("root_url", "url")
        .unionByName(products, allowMissingColumns=True)
        .groupBy("root_url")
        .agg(
            F.expr("count(url) AS categories"),
            F.expr("count(product_key) AS products"),
            F.expr("coalesce(sum(reviews), 0) AS reviews"),
            F.expr("coalesce(sum(negative), 0) AS negative"),
        )
    )


def aggregate_by_local_day(
    reviews: DataFrame, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Aggregate reviews by local creation date, including later-day arrivals and the maximum lag."""
    created_day = format_date("review_created_date", utc_offset_hours)
    return (
        reviews.filter("review_created_date IS NOT NULL")
        .groupBy(created_day.alias("local_day"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_negative()).alias("negative"),
            F.count_if(format_date("arrived_at", utc_offset_hours) > created_day).alias(
                "late"
            ),
            F.max(seconds_between("review_created_date", "arrived_at")).alias(
                "max_lag_seconds"
            ),
            F.count_distinct("arrival_day").alias("lake_days"),
        )
    )
