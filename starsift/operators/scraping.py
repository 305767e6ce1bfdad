"""Extract category links and review blocks from stored HTML pages.

The pages are not well-formed XML, so Spark's XPath functions cannot parse them. The standard
library's lenient HTML parser runs in Arrow UDFs instead, only on pages that contain a marker class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json, text
from starsift.functions.barrier import add_pushdown_barrier
from starsift.operators.skew import salted_join
from starsift.session import materialize

# CSS classes that identify category tree entries on the shop's pages.
TREE_MARKERS = ("TreeItemStyled", "TreeSubItem")

MIN_COMMENT_WORDS = 4

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# HTML elements whose end tag implicitly closes any unclosed div inside them.
_CONTAINER_TAGS = frozenset(
    """article aside blockquote body button dd details div dl dt fieldset figure footer form header
    html li main nav ol section table tbody td tfoot th thead tr ul""".split()
)


@dataclass(frozen=True)
class ReviewMarkers:
    """CSS classes that identify a review block and its parts on the shop's pages."""

    block: str = "review-comment"
    title: str = "review-comment__title"
    body: str = "review-comment__content"
    expander: str = "show-more-content"


def extract_page_links(
    pages: DataFrame, markers: Sequence[str] = TREE_MARKERS
) -> DataFrame:
    """Extract tree links from category pages as ``snapshot_id``, ``parent_url`` and ``child_url``.

    A tree entry's link is the ``href`` of its first direct ``a`` child.
    """

    @F.arrow_udf("array<string>")
    def parse_links_udf(html: pa.Array) -> pa.Array:
        page_links = [_parse_tree_links(page, markers) for page in html.to_pylist()]
        return pa.array(page_links, pa.list_(pa.string()))

    has_marker = F.array_contains(
        F.array(*(F.contains("html", F.lit(m)) for m in markers)), True
    )
    return pages.filter(has_marker).select(
        "snapshot_id",
        F.col("url").alias("parent_url"),
        F.explode(parse_links_udf("html")).alias("child_url"),
    )


def extract_category_links(
    pages: DataFrame, markers: Sequence[str] = TREE_MARKERS
) -> DataFrame:
    """Return the distinct category tree links with the number of ``snapshots`` containing each."""
    links = extract_page_links(pages, markers).groupBy("parent_url", "child_url")
    return links.agg(F.count_distinct("snapshot_id").alias("snapshots"))


def extract_html_reviews(
    pages: DataFrame, markers: ReviewMarkers = ReviewMarkers()
) -> DataFrame:
    """Extract complete review blocks from product pages as ``block_no``, ``rate`` and ``comment``.

    ``rate`` is the rating's text label. Blocks without a title or a body are skipped but still
    count towards ``block_no``.
    """
    blocks_type = pa.list_(pa.struct([("rate", pa.string()), ("comment", pa.string())]))

    @F.arrow_udf("array<struct<rate: string, comment: string>>")
    def parse_blocks_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_review_blocks(page, markers) for page in html.to_pylist()],
            blocks_type,
        )

    return (
        pages.filter(F.contains("html", F.lit(markers.block)))
        .select("snapshot_id", "product_key", F.posexplode(parse_blocks_udf("html")))
        .filter("col IS NOT NULL")
        .select(
            "snapshot_id",
            F.expr("pos + 1 AS block_no"),
            "product_key",
            text.normalize_whitespace("col.rate").alias("rate"),
            text.normalize_whitespace("col.comment").alias("comment"),
        )
        .distinct()
    )


def filter_by_min_words(
    df: DataFrame, column: str = "comment", min_words: int = MIN_COMMENT_WORDS
) -> DataFrame:
    """Keep rows where ``column`` has at least ``min_words`` words."""
    return df.filter(text.word_count(column) >= min_words)


def with_star_rating(scraped_reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the most frequent ``rating`` among messages whose title matches ``rate``, or null if none.

    Pages show only a rating's text label, whereas API reviews have both the label and the number.
    ``agreement`` is the fraction of matching messages with that rating. Ties go to the lower rating.
    """
    fields = {
        "title": strict_json.string("title"),
        "rating": strict_json.get_integer("rating", "int"),
    }
    rating_lookup = (
        add_pushdown_barrier(
            strict_json.extract_fields(messages, "payload", fields), *fields
        )
        .filter("rating IS NOT NULL")
        .groupBy(text.normalize_whitespace("title").alias("rate"), "rating")
        .count()
        .groupBy("rate")
        .agg(
            F.expr("min_by(rating, struct(-count, rating)) AS rating"),
            F.expr("max(count) / sum(count) AS agreement"),
        )
    )
    return salted_join(
        materialize(scraped_reviews), rating_lookup, "rate", ["snapshot_id"], "left"
    )


def _parse_tree_links(html: str, markers: Sequence[str]) -> list[str]:
    links = {}
    for entry in _Page(html).root.find_all("div"):
        if any(marker in entry.classes for marker in markers):
            anchors = (
                c for c in entry.children if isinstance(c, _Element) and c.tag == "a"
            )
            anchor = next(anchors, None)
            if anchor and anchor.attributes.get("href"):
                links[anchor.attributes["href"]] = None
    return list(links)


def _parse_review_blocks(
    html: str, markers: ReviewMarkers
) -> list[tuple[str, str] | None]:
    blocks = []
    for block in _Page(html).root.find_all("div"):
        if markers.block in block.classes.split():
            title = block.find("div", markers.title)
            body = block.find("div", markers.body)
            if body and body.find("span", markers.expander):
                body = body.find("span")
            blocks.append((title.text(), body.text()) if title and body else None)
    return blocks


class _Element:
    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        self.attributes = attributes
        self.classes = attributes.get("class") or ""
        self.children: list[_Element | str] = []

    def descendants(self) -> Iterator[_Element | str]:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, _Element):
                stack += node.children[::-1]

    def find_all(self, tag: str, class_substring: str = "") -> Iterator[_Element]:
        for node in self.descendants():
            if (
                isinstance(node, _Element)
                and node.tag == tag
                and class_substring in node.classes
            ):
                yield node

    def find(self, tag: str, class_substring: str = "") -> _Element | None:
        return next(self.find_all(tag, class_substring), None)

    def text(self) -> str:
        return "".join(node for node in self.descendants() if isinstance(node, str))


class _Page(HTMLParser):
    """Parse a page into an element tree. An end tag also closes any unclosed nested elements.

    As in a browser, an inline element's end tag never closes a div, and ``</br>`` is a line break.
    """

    def __init__(self, html: str):
        super().__init__()
        self.root = _Element("", {})
        self._open = [self.root]
        self._depths = defaultdict(lambda: [0])
        self.feed(html)
        # As in a browser, drop an unterminated tag or comment instead of treating it as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag, attrs):
        # Keep the first value of a duplicate attribute.
        element = _Element(tag, dict(reversed(attrs)))
        self._open[-1].children.append(" " if tag == "br" else element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag):
        depth = self._depths[tag][-1]
        if tag == "br":
            self.handle_starttag(tag, [])
        elif depth and (tag in _CONTAINER_TAGS or depth > self._depths["div"][-1]):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def handle_data(self, data):
        if self._open[-1].tag not in ("script", "style"):
            self._open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers read "<![" as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)
