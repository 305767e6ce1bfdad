"""Queries over the catalogue: the category tree, listings, product lists and review pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import urls
from starsift.jobs.harvest import HarvestJob
from starsift.operators import catalogue, graph, paging, scraping
from starsift.operators.numbering import with_position
from starsift.operators.reviews import parse_payloads
from starsift.session import materialize, scratch_folder, run_concurrently
from starsift.sources.lake import Lake
from starsift.sources.tables import read_table, repartition_if_small
from starsift.sources.text_files import read_lines, write_lines


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parent-to-child links from the stored category pages."""
    return scraping.extract_category_links(
        read_table(spark, data_dir, "category_pages", spread=True)
    )


def category_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category's descendants with the shortest path length to each."""
    return graph.descendants(category_links(spark, data_dir))


def category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of category pages that form cycles and would make a recursive crawl loop."""
    return graph.find_cycles(category_links(spark, data_dir))


def discover_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the stored pages from the roots and write the list of reachable categories."""
    return HarvestJob(spark, scratch_folder(spark, "harvest")).discover_categories(
        read_table(spark, data_dir, "root_categories"),
        read_table(spark, data_dir, "category_pages", spread=True),
    )


def scrape_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comments of at least four words and their rating titles from stored product pages."""
    pages = read_table(spark, data_dir, "product_pages", spread=True)
    return scraping.filter_by_min_words(scraping.extract_html_reviews(pages))


def scraped_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped comments with star ratings inferred from their rating titles."""
    messages = read_table(spark, data_dir, "raw_messages", spread=True)
    return scraping.with_star_rating(
        scrape_page_reviews(spark, data_dir), messages
    ).select(
        "snapshot_id",
        "block_no",
        "product_key",
        "rate",
        "comment",
        "rating",
        "agreement",
    )


def listing_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing requests for a harvest and flag those that have a response."""
    return catalogue.build_listing_requests(
        read_table(spark, data_dir, "category_urls"),
        read_table(spark, data_dir, "listing_responses"),
    )


def harvest_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a list of product paths per category from the URL file and the landed listings."""
    scratch_dir = scratch_folder(spark, "harvest")
    write_lines(
        read_table(spark, data_dir, "category_urls"), f"{scratch_dir}/urls", ["line_no"]
    )
    products = HarvestJob(spark, scratch_dir).write_product_lists(
        read_lines(spark, f"{scratch_dir}/urls"),
        read_table(spark, data_dir, "listing_responses"),
    )
    entries = catalogue.with_list_position(
        catalogue.filter_valid_list_entries(products)
    )
    return entries.select("category", "position", "category_key", "page_no", "url_path")


def refresh_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored product lists and return each line marked as ``'new'`` or ``'kept'``."""
    job = HarvestJob(spark, scratch_folder(spark, "harvest"))
    url_lines = read_table(spark, data_dir, "category_urls")
    job.product_lists.replace(_read_product_lists(spark, data_dir), ["line_no"])
    job.write_product_lists(url_lines, read_table(spark, data_dir, "listing_responses"))
    return job.product_lists.read().select(
        urls.extract_file_category("file_name").alias("category"),
        F.col("line_no").alias("position"),
        "line",
        F.expr("IF(version = 1, 'kept', 'new') AS origin"),
    )


def product_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the refresh, reporting each list's additions, removals and pagination stop reason.

    Many removals with a stop reason other than ``'empty'`` suggest a failed fetch, not delisting.
    """
    responses = read_table(spark, data_dir, "listing_responses")
    categories = catalogue.get_categories_to_harvest(
        read_table(spark, data_dir, "category_urls")
    )
    return catalogue.diff_product_lists(
        read_table(spark, data_dir, "product_lists"),
        paging.with_pagination_stop(categories, responses, "category_key"),
        catalogue.filter_valid_list_entries(
            catalogue.extract_listed_products(categories, responses)
        ),
    ).select("category", "stop_reason", "added", "removed", "unchanged")


def harvest_review_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review dump per category from the product list files and the landed review pages."""
    scratch_dir = scratch_folder(spark, "harvest")
    stored_lists = _read_product_lists(spark, data_dir)

    def round_trip_lists() -> DataFrame:
        write_lines(stored_lists, f"{scratch_dir}/lists", ["line_no"], by=["file_name"])
        return read_lines(spark, f"{scratch_dir}/lists").withColumnRenamed(
            "line_no", "position"
        )

    # File line numbers are consecutive, so map them back to the table's original line numbers.
    positions = with_position(
        stored_lists.drop("line"), "line_no", by=["file_name"], start=1
    )
    lines, line_no_lookup = run_concurrently(
        spark, round_trip_lists, lambda: materialize(positions)
    )
    dumped_reviews = HarvestJob(spark, scratch_dir).write_review_dumps(
        materialize(lines.join(line_no_lookup, ["file_name", "position"])),
        read_table(spark, data_dir, "review_responses", spread=True),
    )
    return parse_payloads(
        repartition_if_small(dumped_reviews), ["id", "rating", "content"]
    ).select(
        "category",
        "line_no",
        "page_no",
        "item_no",
        "product_key",
        "id",
        "rating",
        "content",
    )


def harvest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both harvests, archive the clean reviews and return each stage's counts per category."""
    scratch_dir = scratch_folder(spark, "harvest")
    return HarvestJob(spark, scratch_dir).load_lake(
        read_table(spark, data_dir, "category_urls"),
        read_table(spark, data_dir, "listing_responses"),
        read_table(spark, data_dir, "review_responses", spread=True),
        Lake(spark, f"{scratch_dir}/lake"),
    )


def resume_review_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next review request for each listed product whose pagination is incomplete."""
    return HarvestJob(spark, scratch_folder(spark, "harvest")).write_pending_requests(
        read_table(spark, data_dir, "product_lists"),
        read_table(spark, data_dir, "review_responses", spread=True),
    )


def crawl_stop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped per category and product, and the data lost after it."""

    def audit_api(api: str, key: str) -> DataFrame:
        responses = read_table(spark, data_dir, f"{api}_responses")
        stops = paging.audit_pagination_stops(responses, key).withColumnRenamed(
            key, "request_key"
        )
        return stops.select(F.lit(api).alias("api"), "*")

    return audit_api("listing", "category_key").unionByName(
        audit_api("review", "product_key")
    )


def product_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product IDs parsed from each list line by the anchored and first-match patterns."""
    return (
        read_table(spark, data_dir, "product_lists")
        .select(
            "file_name",
            "line_no",
            urls.product_id("line").alias("product_id"),
            urls.product_id("line", strict=False).alias("first_match_id"),
        )
        .withColumn("differs", F.expr("product_id IS DISTINCT FROM first_match_id"))
    )


def _read_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "product_lists")
    return lines.filter(F.isnotnull(urls.extract_file_category("file_name")))
