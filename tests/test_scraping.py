"""Tests for parsing stored HTML pages. The malformed markup here is synthetic test data."""

import html
import re

from starsift.operators import scraping
from starsift.plans import harvest, lake
from tests import brute_force
from tests.support import (
    START,
    create_df,
    sort_rows,
    make_message_rows,
    review_json,
    collect_sorted_rows,
    read_table_rows,
)

CATEGORY_TREE_HTML = """
<script>row = '<div class="TreeSubItem"><a href="/script">x</a></div>'</script>
<!-- <div class="TreeSubItem"><a href="/comment">x</a></div> --><![unknown]>
<div class="n__TreeItemStyled-k q"><a href="/first?a=1&amp;b=2">x</a><a href="/second">x</a>
  <DIV id=m CLASS='xTreeSubItem'>t<img src=i.png><br></span><A HREF=' /Padded '>x</A></DIV></div>
<div class="TreeSubItem"><span><a href="/nested">x</a></span><a href="/after-nested">x</a></div>
<div class="TreeSubItem"><a name="no-link">x</a><a href="/after-anchor">x</a></div>
<div class="TreeSubItem"><a href="">x</a></div><div class="treesubitem"><a href="/case">x</a></div>
<li class="TreeSubItem"><a href="/list">x</a></li>
<div class="TreeSubItem"><b>left open</div><a href="/outside">x</a>
<div class=TreeSubItem><a href=/first?a=1&amp;b=2>again, and cut off
<!-- never closed <b> <div class=TreeSubItem><a href=/open-comment>
"""

TITLE_HTML = '<div class="review-comment__title"> Very&nbsp;Good</div>'

# A regex is sufficient because the sample pages have consistent markup.
SAMPLE_LINK_PATTERN = (
    r"""(?i)Tree(?:ItemStyled|SubItem)[^>]*>(?:[^<]|<img[^>]*>)*<a href=(["'])(.+?)\1"""
)


def block(body, title=TITLE_HTML, name="review-comment"):
    content = (
        "" if body is None else f'<div class="t review-comment__content">{body}</div>'
    )
    return f'<div class="card {name}"><div>{title}{content}</div></div>'


def test_extracts_first_direct_child_link_of_each_tree_item(spark):
    pages = [(n, "/p", START, CATEGORY_TREE_HTML) for n in (1, 1, 2)] + [
        (3, "/q", START, None)
    ]
    assert collect_sorted_rows(
        scraping.extract_category_links(create_df(spark, "category_pages", pages))
    ) == [
        ("/p", " /Padded ", 2),
        ("/p", "/after-nested", 2),
        ("/p", "/first?a=1&b=2", 2),
    ]


def test_extracts_reviews_and_filters_by_word_count(spark):
    page = "".join(
        [
            f"<!-- {block('in a comment of the page')} -->",
            f"<script>'{block('in a page script too')}'</script>",
            block("only looks like a block", name="review-comments"),
            block("one<br>two <b>th</b>ree&nbsp;&lt;4&gt; <i>left open"),
            block(None),
            block("this block has no title", title=""),
            block(
                "<span>shown <span>part of</span> it</span><span class=show-more-content>more"
            ),
            block("<span>a span</span> but no expander<script>hidden()</script>"),
            block("three  words\u2003only"),
        ]
    )
    pages = create_df(
        spark, "product_pages", [(7, "p", START, page)] * 2 + [(8, "q", START, None)]
    )
    reviews = scraping.extract_html_reviews(pages)
    expected = [
        (7, 1, "p", "Very Good", "one two three <4> left open"),
        (7, 4, "p", "Very Good", "shown part of it"),
        (7, 5, "p", "Very Good", "a span but no expander"),
        (7, 6, "p", "Very Good", "three words only"),
    ]
    assert collect_sorted_rows(reviews) == expected
    assert collect_sorted_rows(scraping.filter_by_min_words(reviews)) == expected[:3]


def test_category_traversal_matches_brute_force_on_sample_pages(spark, sample_dir):
    pages = [
        row
        for row in read_table_rows(sample_dir, "category_pages")
        if row["html"] is not None
    ]
    edges = {
        (page["url"], html.unescape(match[2]))
        for page in pages
        for match in re.finditer(
            SAMPLE_LINK_PATTERN, page["html"].partition("<main>")[2]
        )
    }
    roots = {row["root_url"] for row in read_table_rows(sample_dir, "root_categories")}
    stored_urls = {page["url"] for page in pages}

    assert [
        row[:2]
        for row in collect_sorted_rows(harvest.category_links(spark, sample_dir))
    ] == sorted(edges)
    assert collect_sorted_rows(
        harvest.discover_categories(spark, sample_dir)
    ) == sort_rows(
        (url, depth, url in stored_urls)
        for url, depth in brute_force.depths_from(edges, roots).items()
    )
    assert [
        row[:2]
        for row in collect_sorted_rows(lake.category_tree_rollup(spark, sample_dir))
    ] == sort_rows(
        (root, len(brute_force.depths_from(edges, [root]))) for root in roots
    )


def test_titles_map_to_most_frequent_star_rating(spark):
    title_ratings = [("Very  Good", 5)] * 3 + [
        ("Very Good", 1),
        ("So-so", 3),
        ("So-so", 2),
        ("New", "5"),
    ]
    payloads = [
        review_json(rating=rating, title=title) for title, rating in title_ratings
    ]
    scraped_reviews = create_df(
        spark, "snapshot_id int, rate string", enumerate(["Very Good", "So-so", "New"])
    )
    rated_reviews = scraping.with_star_rating(
        scraped_reviews, create_df(spark, "raw_messages", make_message_rows(payloads))
    )
    assert collect_sorted_rows(rated_reviews.select("rate", "rating", "agreement")) == [
        ("New", None, None),
        ("So-so", 2, 0.5),
        ("Very Good", 5, 0.75),
    ]


def test_unmatched_inline_end_tag_does_not_truncate_comment(spark):
    page = (
        '<span><p><div class="review-comment"><div class="review-comment__title">Good</div>'
        '<div class="review-comment__content">one two </span>three</br>four</p> five</div></div>'
    )
    reviews = scraping.extract_html_reviews(
        create_df(spark, "product_pages", [(1, "7", START, page)])
    )
    assert collect_sorted_rows(reviews.select("comment")) == [
        ("one two three four five",)
    ]
