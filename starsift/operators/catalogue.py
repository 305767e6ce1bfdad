"""Parse category URLs and extract their product paths and reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json, urls
from starsift.operators import paging
from starsift.operators.numbering import with_position


def parse_category_lines(lines: DataFrame) -> DataFrame:
    """Add ``category`` and ``category_key`` to URL lines; ``category`` is null if malformed."""
    return lines.select("*", *urls.parse_category_url("line"))


def get_categories_to_harvest(lines: DataFrame) -> DataFrame:
    """Return the last ``category_key`` per ``category``, since list files are named by slug."""
    return (
        parse_category_lines(lines)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.max_by("category_key", "line_no").alias("category_key"))
    )


def parse_list_lines(lines: DataFrame) -> DataFrame:
    """Return lines from ``<category>.txt`` files, adding ``category`` and ``product_key``.

    ``product_key`` is null if the line does not contain one.
    """
    return lines.select(
        "*",
        urls.extract_file_category("file_name").alias("category"),
        urls.product_key("line").alias("product_key"),
    ).filter("category IS NOT NULL")


def explode_items(pages: DataFrame, output_col: str) -> DataFrame:
    """Explode each page's ``data`` array into ``output_col``, with a 1-based ``item_no``.

    Null entries are dropped but still count towards the numbering.
    """
    return (
        pages.selectExpr("*", f"posexplode(data) AS (at, {output_col})")
        .filter(F.isnotnull(output_col))
        .withColumn("item_no", F.col("at") + 1)
        .drop("data", "items", "at")
    )


def filter_valid_list_entries(products: DataFrame) -> DataFrame:
    """Keep products whose path is a single non-empty line, as required by the list file format."""
    return products.filter(F.col("url_path").rlike(r"^[^\r\n]+\z"))


def with_list_position(entries: DataFrame) -> DataFrame:
    """Add each entry's 1-based ``position`` within its category's list."""
    sort_key_df = entries.withColumn(
        "place", F.expr("shiftleft(bigint(page_no), 31) + item_no")
    )
    return with_position(sort_key_df, "place", by=["category"], start=1).drop(
        "place", "total"
    )


def extract_listed_products(
    categories: DataFrame, listing_responses: DataFrame
) -> DataFrame:
    """Extract each category's product paths from its contiguous valid listing pages."""
    paths = strict_json.get_member_strings("data", "url_path")
    pages = paging.join_contiguous_pages(
        listing_responses, "category_key", categories, ["category"], paths
    )
    return explode_items(pages, "url_path")


def extract_product_reviews(
    products: DataFrame, review_responses: DataFrame, line_id_cols: Sequence[str]
) -> DataFrame:
    """Extract reviews from each product's contiguous valid pages, once per line that lists it.

    Each review's ``payload`` is single-line JSON with all fields preserved.
    """
    valid_products = products.filter("product_key IS NOT NULL")
    pages = paging.join_contiguous_pages(
        review_responses, "product_key", valid_products, line_id_cols
    )
    return explode_items(pages, "payload")


def diff_product_lists(
    list_lines: DataFrame, categories: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count the ``added``, ``removed`` and ``unchanged`` products per harvested category.

    New entries are compared with the stored lists by product key, so a renamed path or another
    offer for the same product does not count as a change.
    """
    existing_df = parse_list_lines(list_lines).selectExpr(
        "category", "product_key", "false AS fresh"
    )
    incoming_df = entries.select("category", urls.product_key("url_path"), F.lit(True))
    change_counts = (
        existing_df.union(incoming_df)
        .filter("product_key IS NOT NULL")
        .groupBy("category", "product_key")
        .agg(
            F.expr("bool_or(NOT fresh) AS was_listed"),
            F.expr("bool_or(fresh) AS is_listed"),
        )
        .groupBy("category")
        .agg(
            F.expr("count_if(NOT was_listed) AS added"),
            F.expr("count_if(NOT is_listed) AS removed"),
            F.expr("count_if(was_listed AND is_listed) AS unchanged"),
        )
    )
    return categories.join(change_counts, "category", "left").fillna(
        0, change_counts.columns[1:]
    )


def build_listing_requests(
    lines: DataFrame, listing_responses: DataFrame, api_root: str = urls.API_ROOT
) -> DataFrame:
    """Build all listing requests for the category URLs; ``landed`` flags those with a response."""
    categories = (
        parse_category_lines(lines)
        .filter("category IS NOT NULL")
        .select("category", "category_key")
        .distinct()
    )
    stop_pages = paging.with_pagination_stop(
        categories, listing_responses, "category_key"
    )
    return paging.explode_requested_pages(stop_pages).select(
        "category",
        "category_key",
        "page_no",
        urls.listing_request_url(api_root).alias("request_url"),
        F.expr("page_no < stop_page OR stop_reason != 'missing' AS landed"),
    )


def build_pending_review_requests(
    lines: DataFrame, review_responses: DataFrame, api_root: str = urls.API_ROOT
) -> DataFrame:
    """Build the next request for each listed product whose reviews are not fully fetched."""
    products = (
        lines.select(urls.product_key("line").alias("product_key")).dropna().distinct()
    )
    return (
        paging.with_pagination_stop(products, review_responses, "product_key")
        .filter("stop_reason != 'empty'")
        .selectExpr(
            "product_key", "stop_page AS next_page", "stop_reason AS reason", "attempts"
        )
        .withColumn("request_url", urls.review_request_url("next_page", api_root))
    )
