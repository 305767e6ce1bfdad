"""Parse the shop's category URLs and product paths, and build its API request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.text import trim

API_ROOT = "https://shop.example/api"
LISTING_PAGE_SIZE = 40

# Category URLs end in /<slug>/c<id>, product paths contain -p<id>.html, and lists are <slug>.txt.
_CATEGORY_URL_PATTERN = r"/([^/]+)/c([0-9]+)\z"
_PRODUCT_PATH_PATTERN = r"-p([0-9]+)\.html"
_FIRST_P_NUMBER_PATTERN = r"p([0-9]+)"
_LIST_FILE_PATTERN = r"(?s)^(.+)\.txt\z"


def _extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_category_slug(url: Column | str) -> Column:
    """Return the slug of a URL that ends exactly in ``/<slug>/c<id>``, otherwise null."""
    return _extract_or_null(url, _CATEGORY_URL_PATTERN)


def parse_category_url(line: Column | str) -> tuple[Column, Column]:
    """Parse a manually entered URL into ``category`` and ``category_key``.

    Surrounding whitespace is ignored. ``category`` is null if the line is malformed.
    """
    url = trim(line)
    return (
        F.nullif(trim(extract_category_slug(url)), F.lit("")).alias("category"),
        _extract_or_null(url, _CATEGORY_URL_PATTERN, 2).alias("category_key"),
    )


def extract_file_category(file_name: Column | str) -> Column:
    """Return the category from a ``<category>.txt`` file name, otherwise null."""
    return _extract_or_null(file_name, _LIST_FILE_PATTERN)


def product_key(path: Column | str) -> Column:
    """Return the digits of the first ``-p<digits>.html`` in a product path, otherwise null."""
    return _extract_or_null(path, _PRODUCT_PATH_PATTERN)


def product_id(path: Column | str, strict: bool = True) -> Column:
    """Return a path's product id as a bigint, or null if it is missing or overflows 64 bits.

    With ``strict=False``, uses the first ``p<digits>`` anywhere, which gives the wrong id for paths
    such as ``case-ip15-p123.html``. This mode exists to audit harvests that used that rule.
    """
    pattern = _PRODUCT_PATH_PATTERN if strict else _FIRST_P_NUMBER_PATTERN
    return _extract_or_null(path, pattern).try_cast("bigint")


def listing_request_url(api_root: str = API_ROOT) -> Column:
    """Build the listing request URL from ``category``, ``category_key`` and ``page_no``."""
    template = f"%s/listings?limit={LISTING_PAGE_SIZE}&category=%s&page=%s&urlKey=%s"
    return F.format_string(
        template, F.lit(api_root), "category_key", "page_no", "category"
    )


def review_request_url(page_col: str, api_root: str = API_ROOT) -> Column:
    """Build the review request URL from ``product_key`` and the page number in ``page_col``."""
    return F.format_string(
        "%s/reviews?product_id=%s&page=%s", F.lit(api_root), "product_key", page_col
    )
