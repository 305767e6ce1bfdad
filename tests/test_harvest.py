"""Tests for pagination and the harvest jobs, using small synthetic responses covering every failure mode."""

import json
import random
from datetime import timedelta

import pytest

from starsift.functions import urls
from starsift.jobs.harvest import HarvestJob
from starsift.jobs.ingest import IngestPipeline
from starsift.operators import catalogue, paging, skew
from starsift.plans import harvest as queries
from starsift.sources.lake import Lake
from tests import brute_force
from tests.support import (
    START,
    get_data_file_mtimes,
    create_df,
    sort_rows,
    review_json,
    collect_sorted_rows,
    write_table,
)

FAILED_RESPONSES = [
    None,
    "",
    "<html>",
    '{"data":null}',
    '{"data":{}}',
    '{"data":[1',
    '[{"data":[1]}]',
]


def make_page_row(fetch_id, key, page_no, *items):
    return fetch_id, key, page_no, START, json.dumps({"data": items}, indent=1)


def make_path_items(*values):
    return [{"url_path": value} for value in values]


@pytest.fixture
def responses(monkeypatch):
    monkeypatch.setattr(paging, "PAGES_PER_BLOCK", 4)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    rng = random.Random(9)
    bodies = [
        *FAILED_RESPONSES,
        '{"data":[1]} x',
        *(json.dumps({"data": [0] * n}) for n in range(15)),
    ]
    rows = [
        (
            fetch_id,
            f"k{rng.randrange(30)}",
            rng.randint(-1, 6),
            START,
            rng.choice(bodies),
        )
        for fetch_id in range(400)
    ]
    rows += [make_page_row(500 + n, "long", n, n) for n in range(1, 40) if n != 32]
    rows += [make_page_row(600, "zero", 0, 1), make_page_row(601, "last", 2**31 - 1, 1)]
    return rows + rows[::5]


def test_contiguous_pages_match_brute_force(spark, responses):
    key_rows = list(
        enumerate([*{row[1] for row in responses}, *["long"] * 6, "unasked"])
    )
    pages_df = paging.join_contiguous_pages(
        create_df(spark, "review_responses", responses),
        "product_key",
        create_df(spark, "n int, product_key string", key_rows),
        ["n"],
    )
    assert collect_sorted_rows(pages_df.select("n", "page_no", "items")) == [
        (n, page_no, len(items))
        for n, key in key_rows
        for page_no, items in enumerate(brute_force.kept_pages(responses, key), start=1)
    ]


def test_pagination_stop_audit_matches_brute_force(spark, responses):
    def get_expected_audit(key):
        stop_page, reason, _ = brute_force.find_pagination_stop(responses, key)
        sizes = {
            n: len(items)
            for n, items in brute_force.get_valid_pages(responses, key).items()
        }
        retained, dropped = (
            [s for n, s in sizes.items() if (n < stop_page) == before_stop]
            for before_stop in (True, False)
        )
        return key, len(retained), sum(retained), reason, len(dropped), sum(dropped)

    result = paging.audit_pagination_stops(
        create_df(spark, "review_responses", responses), "product_key"
    )
    assert collect_sorted_rows(result) == sort_rows(
        map(get_expected_audit, {row[1] for row in responses})
    )


def test_requested_pages_end_at_stop_page(spark, responses):
    keys = sorted({*(row[1] for row in responses), "unasked"})
    stops_df = paging.with_pagination_stop(
        create_df(spark, "product_key string", zip(keys)),
        create_df(spark, "review_responses", responses),
        "product_key",
    )
    expected_stops = [
        (key, *brute_force.find_pagination_stop(responses, key)) for key in keys
    ]
    assert (
        collect_sorted_rows(
            stops_df.select("product_key", "stop_page", "stop_reason", "attempts")
        )
        == expected_stops
    )
    assert collect_sorted_rows(
        paging.explode_requested_pages(stops_df).select("product_key", "page_no")
    ) == [
        (key, n + 1)
        for key, stop_page, _, _ in expected_stops
        for n in range(stop_page)
    ]


def test_categories_are_deduplicated_to_last_valid_url(spark):
    lines = ["/a/c1", "\thttps://x/ a /c02 ", "/A/c7"]
    lines += ["/a/c3/", "/a/c4?x", "b/c5", "/ /c6", "/b/c", ""]
    categories_df = catalogue.get_categories_to_harvest(
        create_df(spark, "category_urls", enumerate(lines))
    )
    assert collect_sorted_rows(categories_df) == [("A", "7"), ("a", "02")]


def test_extracts_product_ids(spark):
    cases = [
        ("case-ip15-p123.html?spid=9", 123, 15),
        ("a-p1.htm-p007.html-p9.html", 7, 1),
        ("a-P1.html", None, None),
        (f"p2-p{2**63}.html", None, 2),
    ]
    df = create_df(spark, "path string", [case[:1] for case in cases])
    ids_df = df.select(
        "path", urls.product_id("path"), urls.product_id("path", strict=False)
    )
    assert collect_sorted_rows(ids_df) == sort_rows(cases)


def test_harvest_overwrites_only_harvested_product_lists(spark, tmp_path):
    job = HarvestJob(spark, str(tmp_path))
    existing_rows = [
        ("kept.txt", 5, ""),
        ("kept.txt", 9, " k "),
        ("a.txt", 1, "old"),
        ("b.txt", 1, "old"),
    ]
    initial_version = job.product_lists.replace(
        create_df(spark, "product_lists", existing_rows), ["line_no"]
    )
    mtimes_before = get_data_file_mtimes(initial_version)
    urls_df = create_df(
        spark, "category_urls", [(1, "/a/c1"), (2, "/b/c2"), (3, "oops")]
    )
    listings = [
        make_page_row(
            1, "1", 2, *make_path_items("z", "", "two\nlines", None, 7), None, {}
        ),
        make_page_row(2, "1", 1, *make_path_items("y", "x", "x")),
        make_page_row(3, "2", 2, *make_path_items("behind a gap")),
    ]
    for _ in range(2):
        job.write_product_lists(
            urls_df, create_df(spark, "listing_responses", listings)
        )
        assert collect_sorted_rows(job.product_lists.read().drop("version")) == [
            *[("a.txt", n, line) for n, line in enumerate("yxxz", start=1)],
            ("kept.txt", 1, ""),
            ("kept.txt", 2, " k "),
        ]
    assert collect_sorted_rows(job.product_lists.names()) == [
        ("a.txt",),
        ("b.txt",),
        ("kept.txt",),
    ]
    assert collect_sorted_rows(job.malformed_urls.read()) == [(3, "oops")]
    assert get_data_file_mtimes(initial_version) == mtimes_before


def test_dumps_preserve_line_numbers_and_item_positions(spark, tmp_path):
    list_rows = [
        ("a.txt", 10, "x-p1.html"),
        ("a.txt", 15, "no id"),
        ("a.txt", 70, " y-p1.html\r"),
    ]
    write_table(tmp_path, "product_lists", [*list_rows, ("a.bak", 1, "x-p1.html")])
    items = [
        None,
        '{"id":1}',
        {"id": 2, "rating": 5.0, "content": {"b": 1, "a": 2}},
        [{}],
        {},
    ]
    write_table(tmp_path, "review_responses", [make_page_row(1, "1", 1, *items)] * 2)
    assert collect_sorted_rows(queries.harvest_review_dumps(spark, str(tmp_path))) == [
        ("a", line_no, 1, item_no, "1", *fields)
        for line_no in (10, 70)
        for item_no, fields in [
            (3, (2, None, '{"b":1,"a":2}')),
            (5, (None, None, None)),
        ]
    ]


def test_lake_load_is_idempotent_and_dumps_can_be_ingested(spark, tmp_path):
    payloads = [
        review_json("très\nbien fait", rating, extra=[{"x": None}]) for rating in (1, 5)
    ]
    items = [*map(json.loads, payloads), {"content": "undated"}]
    tables = (
        create_df(spark, "category_urls", [(1, "/a/c1"), (2, "/empty/c2")]),
        create_df(
            spark,
            "listing_responses",
            [make_page_row(1, "1", 1, *make_path_items("x-p7.html", "x", "x-p7.html"))],
        ),
        create_df(spark, "review_responses", [make_page_row(1, "7", 1, *items)]),
    )
    job = HarvestJob(spark, f"{tmp_path}/harvest")
    lake = Lake(spark, f"{tmp_path}/lake")
    for _ in range(2):
        counts_df = job.load_lake(*tables, lake)
        assert collect_sorted_rows(counts_df) == [
            ("a", 2, 6, 4, 2),
            ("empty", 0, 0, 0, 0),
        ]
        assert collect_sorted_rows(lake.read().groupBy("arrival_day").count()) == [
            ("2024-06-22", 4)
        ]
    assert [
        json.loads(row[2]) for row in collect_sorted_rows(job.review_dumps.read())
    ] == items * 2

    pipeline = IngestPipeline(spark, f"{tmp_path}/flow")
    pipeline.run(f"{tmp_path}/harvest/review_dumps/v000002", stages=["gateway"])
    receipts_df = pipeline.gateway.receipts().groupBy("file_name", "status").count()
    assert collect_sorted_rows(receipts_df) == [("a.jsonl", "admitted", 6)]


def test_incremental_harvest_of_shifted_pages_inserts_only_new_reviews(spark, tmp_path):
    def make_review(text, **fields):
        return json.loads(review_json(text, **fields))

    def run_harvest(product_paths, *pages):
        HarvestJob(spark, f"{tmp_path}/harvest").load_lake(
            create_df(spark, "category_urls", [(1, "/a/c1")]),
            create_df(
                spark,
                "listing_responses",
                [make_page_row(1, "1", 1, *make_path_items(*product_paths))],
            ),
            create_df(spark, "review_responses", pages),
            lake := Lake(spark, f"{tmp_path}/lake"),
        )
        return [
            content for (content,) in collect_sorted_rows(lake.read().select("content"))
        ]

    initial_reviews = [
        make_review("known", id=1),
        make_review("no id"),
        make_review("no id"),
    ]
    assert run_harvest(["x-p7.html"], make_page_row(1, "7", 1, *initial_reviews)) == [
        "known",
        "no id",
        "no id",
    ]
    updated = [review | {"thank_count": 3} for review in initial_reviews]
    refetched = [
        make_page_row(8, "7", 1, make_review("new", id=2), updated[0]),
        make_page_row(9, "7", 2, *updated[1:]),
    ]
    next_day_pages = [
        (*row[:3], START + timedelta(days=1), row[4]) for row in refetched
    ]
    assert run_harvest(["y-p8.html", "x-p7.html"], *next_day_pages) == [
        "known",
        "new",
        "no id",
        "no id",
    ]


def test_lines_without_product_id_are_reported(spark, tmp_path):
    job = HarvestJob(spark, str(tmp_path))
    lines_df = create_df(
        spark, "product_lists", [("a.txt", 1, "no id"), ("a.txt", 2, "x-p1.html")]
    )
    assert job.write_review_dumps(
        lines_df, create_df(spark, "review_responses", [])
    ).isEmpty()
    assert collect_sorted_rows(job.lines_without_product.read()) == [
        ("a.txt", 1, "no id")
    ]
    assert job.review_dumps.read().isEmpty()


def test_pending_requests_are_written_one_per_line(spark, tmp_path):
    job = HarvestJob(spark, str(tmp_path))
    lines_df = create_df(
        spark, "product_lists", [("a", n, f"x-p{n % 3 + 1}.html") for n in range(4)]
    )
    response_rows = [
        make_page_row(1, "1", 1, {}),
        (2, "1", 2, START, None),
        make_page_row(3, "2", 1),
    ]
    job.write_pending_requests(
        lines_df, create_df(spark, "review_responses", response_rows)
    )
    assert "".join(
        path.read_text() for path in sorted(get_data_file_mtimes(tmp_path))
    ) == (
        "https://shop.example/api/reviews?product_id=1&page=2\n"
        "https://shop.example/api/reviews?product_id=3&page=1\n"
    )


def test_discovery_overwrites_category_list(spark, tmp_path):
    job = HarvestJob(spark, str(tmp_path))
    link = '<div class="TreeSubItem"><a href="/b/c2">b</a></div>'
    pages_df = create_df(
        spark, "category_pages", [(1, "/z/c1", START, link), (2, "/b/c2", START, None)]
    )
    job.discover_categories(
        create_df(spark, "root_categories", [("/old/c0",)]), pages_df
    )
    discovered_df = job.discover_categories(
        create_df(spark, "root_categories", [("/z/c1",)]), pages_df
    )
    assert collect_sorted_rows(discovered_df) == [
        ("/b/c2", 1, False),
        ("/z/c1", 0, True),
    ]
    assert collect_sorted_rows(job.categories.read()) == [(1, "/z/c1"), (2, "/b/c2")]
