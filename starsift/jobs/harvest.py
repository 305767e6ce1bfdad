"""Load stored category pages and API responses into product lists, review dumps and the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions import urls
from starsift.operators import catalogue, reviews
from starsift.operators.graph import category_closure
from starsift.operators.scraping import extract_page_links
from starsift.session import materialize, run_concurrently
from starsift.sources.folders import SnapshotTable
from starsift.sources.lake import Lake
from starsift.sources.text_files import TextFiles, TextList


class HarvestJob:
    """Writes harvest outputs under ``root``. Rerunning a step overwrites its previous output."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.categories = TextList(spark, f"{root}/categories")
        self.product_lists = TextFiles(spark, f"{root}/product_lists")
        self.review_dumps = TextFiles(spark, f"{root}/review_dumps")
        self.pending_requests = TextList(spark, f"{root}/pending_requests")
        self.malformed_urls = SnapshotTable(spark, f"{root}/malformed_urls")
        self.lines_without_product = SnapshotTable(
            spark, f"{root}/lines_without_product"
        )

    def discover_categories(self, roots: DataFrame, pages: DataFrame) -> DataFrame:
        """Traverse the stored pages from every ``root_url`` and write the reachable URLs.

        Returns each ``url`` with its ``depth`` and a ``has_page`` flag, true if its page is stored.
        """
        reachable_urls = category_closure(
            extract_page_links(pages), roots.selectExpr("root_url AS url")
        )
        # Strip line breaks inside links, as browsers do.
        line = F.translate("url", "\r\n", "")
        self.categories.replace(
            reachable_urls.withColumn("line", line), ["depth", "url"]
        )
        stored_urls = (
            pages.filter("html IS NOT NULL")
            .selectExpr("url", "true AS has_page")
            .distinct()
        )
        return reachable_urls.join(stored_urls, "url", "left").fillna(
            {"has_page": False}
        )

    def write_product_lists(
        self, url_lines: DataFrame, listing_responses: DataFrame
    ) -> DataFrame:
        """Overwrite the list of each category in ``url_lines``, even if the new list is empty.

        Other lists are left unchanged. Returns the listing items for the requested categories.
        """
        parsed_df = catalogue.parse_category_lines(url_lines)
        malformed_df = parsed_df.filter("category IS NULL").select("line_no", "line")
        categories, _ = run_concurrently(
            self._spark,
            lambda: materialize(catalogue.get_categories_to_harvest(url_lines)),
            lambda: self.malformed_urls.replace(malformed_df),
        )
        products = materialize(
            catalogue.extract_listed_products(categories, listing_responses)
        )
        self.product_lists.replace(
            _with_file_name(
                catalogue.filter_valid_list_entries(products), ".txt"
            ).withColumnRenamed("url_path", "line"),
            order=["page_no", "item_no"],
            names=_with_file_name(categories, ".txt"),
        )
        return products

    def write_review_dumps(
        self, list_lines: DataFrame, review_responses: DataFrame
    ) -> DataFrame:
        """Overwrite the JSON-lines dump of each listed category and return the reviews written."""
        parsed_df = catalogue.parse_list_lines(list_lines)
        malformed_df = parsed_df.filter("product_key IS NULL").select(
            "file_name", "line_no", "line"
        )
        products = parsed_df.select("category", "line_no", "product_key")
        raw_reviews, _ = run_concurrently(
            self._spark,
            lambda: self._dump(
                products, ["line_no"], review_responses, categories=parsed_df
            ),
            lambda: self.lines_without_product.replace(malformed_df),
        )
        return raw_reviews

    def write_pending_requests(
        self, list_lines: DataFrame, review_responses: DataFrame
    ) -> DataFrame:
        """Write and return the review requests needed to resume an interrupted harvest."""
        pending_df = materialize(
            catalogue.build_pending_review_requests(list_lines, review_responses)
        )
        self.pending_requests.replace(
            pending_df.selectExpr("request_url AS line"), ["line"]
        )
        return pending_df

    def load_lake(
        self,
        url_lines: DataFrame,
        listing_responses: DataFrame,
        review_responses: DataFrame,
        lake: Lake,
    ) -> DataFrame:
        """Write product lists and review dumps, then archive the cleaned reviews by fetch date.

        Returns per-category counts of ``products``, ``reviews``, ``archived`` reviews and
        ``negative`` reviews. Later harvests insert only reviews missing from the lake, even if
        listing order or pagination has changed.
        """
        categories = catalogue.get_categories_to_harvest(url_lines).select("category")
        products = self.write_product_lists(url_lines, listing_responses).select(
            "category",
            F.col("page_no").alias("listing_page"),
            F.col("item_no").alias("listing_item"),
            urls.product_key("url_path").alias("product_key"),
        )
        listing_order = ["listing_page", "listing_item"]
        raw_reviews = self._dump(products, listing_order, review_responses, categories)

        clean_df = reviews.clean_messages(
            raw_reviews.withColumnRenamed("fetched_at", "arrived_at"), ["id"]
        )
        keyed_df = _with_stable_id(clean_df, [*listing_order, "page_no", "item_no"])
        lake.add_missing(
            reviews.flatten_reviews(keyed_df), ["review_id", "product_key"]
        )

        return (
            categories.unionByName(products.select("category", "product_key"), True)
            .unionByName(raw_reviews.select("category", "item_no"), True)
            .unionByName(clean_df.select("category", "rating"), True)
            .groupBy("category")
            .agg(
                F.count("product_key").alias("products"),
                F.count("item_no").alias("reviews"),
                F.count("rating").alias("archived"),
                F.count_if(reviews.is_negative()).alias("negative"),
            )
        )

    def _dump(
        self,
        products: DataFrame,
        order_cols: Sequence[str],
        responses: DataFrame,
        categories: DataFrame,
    ) -> DataFrame:
        raw_reviews = materialize(
            catalogue.extract_product_reviews(
                products, responses, ["category", *order_cols]
            )
        )
        self.review_dumps.replace(
            _with_file_name(raw_reviews, ".jsonl").withColumnRenamed("payload", "line"),
            order=[*order_cols, "page_no", "item_no"],
            names=_with_file_name(categories, ".jsonl"),
        )
        return raw_reviews


def _with_stable_id(clean_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a surrogate ``msg_offset`` that is stable for each review across harvests.

    It hashes the category, product key, review id (or the review fields if the id is null) and
    row number among duplicates. It is always negative, so it cannot collide with a topic offset.
    """
    content_hash = F.when(F.isnull("id"), F.xxhash64(*reviews.REVIEW_FIELDS))
    key_cols = [F.col("category"), F.col("product_key"), F.col("id"), content_hash]
    occurrence = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    offset = F.xxhash64(*key_cols, occurrence).bitwiseOR(F.lit(-(1 << 63)))
    return clean_df.withColumn("msg_offset", offset)


def _with_file_name(df: DataFrame, extension: str) -> DataFrame:
    return df.withColumn("file_name", F.concat("category", F.lit(extension)))
