"""End-to-end tests for queries with no SQL equivalent, using small synthetic tables with edge cases."""

import json
from collections import Counter
from statistics import fmean

import pytest

from starsift.plans import harvest, lake, models, pairs, streams, text
from tests import brute_force
from tests.odd_payloads import EDGE_CASE_PAYLOADS
from tests.planted import FAST_MODEL_FAMILIES, area, make_synthetic_reviews
from tests.support import (
    START,
    sort_rows,
    make_message_rows,
    review_json,
    collect_sorted_rows,
    write_table,
)

LINKS = {"/a/c1": ["/b/c2", "/b/c2"], "/b/c2": ["/a/c1", "/d/c4"], "/e/c5": ["/e/c5"]}

EDGE_CASE_REVIEWS = [
    (900, "7", None, None, 5, START, "2024-06-01"),
    (901, "7", None, "", 1, START, "2024-06-01"),
    (902, "7", None, " \t", -1, START, "2024-06-01"),
    (903, None, None, "unrated", None, START, "2024-06-01"),
    (904, "7", None, "LOVELY", 10, START, "2024-05-31"),
]


def make_film_payloads():
    """Build review payloads that each contain a token identifying the film, plus edge cases and invalid pairs."""
    reviews = [
        {"review": f"Clue{n % 25}! seen {n}", "movie": f"film{n % 25}"}
        for n in range(620)
    ]
    edge_cases = [
        {"review": "same", "movie": "same"},
        {"review": "", "movie": "film1"},
        {"movie": 3},
    ]
    return [None, "{bad", *map(json.dumps, edge_cases + reviews[:1] + reviews)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("built")
    link_template = '<div class="TreeSubItem"><a href="{}">x</a></div>'
    pages = [
        (n, url, START, "".join(map(link_template.format, LINKS[url])))
        for n, url in enumerate(LINKS)
    ]
    write_table(
        data_dir, "category_pages", [*pages, pages[0], (9, "/d/c4", START, None)]
    )
    write_table(data_dir, "root_categories", [("/a/c1",), ("/a/c1",), ("/z/c9",)])
    write_table(
        data_dir, "product_lists", [("d.txt", 1, "x-p7.html"), ("d.txt", 2, "")]
    )
    write_table(data_dir, "review_lake", make_synthetic_reviews() + EDGE_CASE_REVIEWS)
    peak_day_rows = [
        (1000 + row[0], None, START, review_json(row[3], row[4]))
        for row in make_synthetic_reviews()
    ]
    write_table(
        data_dir,
        "raw_messages",
        make_message_rows([*EDGE_CASE_PAYLOADS * 2, None]) + peak_day_rows,
    )
    pair_rows = [
        (5 * n, START, payload, None, None)
        for n, payload in enumerate(make_film_payloads())
    ]
    write_table(data_dir, "pair_messages", pair_rows)
    return str(data_dir)


def test_category_queries(spark, tables):
    assert collect_sorted_rows(harvest.category_descendants(spark, tables)) == [
        ("/a/c1", "/b/c2", 1),
        ("/a/c1", "/d/c4", 2),
        ("/b/c2", "/a/c1", 1),
        ("/b/c2", "/d/c4", 1),
    ]
    assert collect_sorted_rows(harvest.category_cycles(spark, tables)) == [
        ("/a/c1", "/a/c1", 2),
        ("/b/c2", "/a/c1", 2),
        ("/e/c5", "/e/c5", 1),
    ]
    assert collect_sorted_rows(lake.category_tree_rollup(spark, tables)) == [
        ("/a/c1", 3, 1, 2, 1),
        ("/z/c9", 1, 0, 0, 0),
    ]


def test_replays_are_deduplicated_by_exact_payload(spark, tables):
    payloads = {
        *EDGE_CASE_PAYLOADS,
        *(review_json(row[3], row[4]) for row in make_synthetic_reviews()),
    }
    expected = [
        (payload,)
        for payload in payloads
        if brute_force.json_object(payload) is not None
    ]
    deduplicated_df = streams.stream_drop_replays(spark, tables)
    assert collect_sorted_rows(deduplicated_df.select("payload")) == sort_rows(expected)


def test_compaction_preserves_dirty_rows(spark, tables):
    daily_df = lake.compact_lake(spark, tables).select(
        "arrival_day", "reviews", "last_id"
    )
    assert collect_sorted_rows(daily_df) == [
        ("2024-05-31", 1, 904),
        ("2024-06-01", 204, 903),
    ]


def test_approx_frequent_terms_are_exact_on_small_input(spark, tmp_path):
    write_table(tmp_path, "review_lake", make_synthetic_reviews(20) + EDGE_CASE_REVIEWS)
    write_table(tmp_path, "stop_phrases", zip([" The\t", "the", "box came", ""]))
    counts = Counter(
        t
        for row in make_synthetic_reviews(20) + EDGE_CASE_REVIEWS
        for t in brute_force.terms(row[3])
    )
    assert collect_sorted_rows(
        text.approx_frequent_terms(spark, str(tmp_path))
    ) == sort_rows((term, n, term == "the") for term, n in counts.items())


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_each_model_family_scores_edge_cases_and_meets_auc_threshold(
    spark, tables, monkeypatch, name
):
    for attr_name, family in zip(
        ["LOGISTIC", "FOREST", "BOOSTED"], FAST_MODEL_FAMILIES
    ):
        monkeypatch.setattr(models, attr_name, family)
    predictions = getattr(models, f"train_{name}")(spark, tables).collect()
    assert sorted(row[:2] for row in predictions if row.review_id >= 900) == [
        (902, 0),
        (904, 1),
    ]
    assert area([row for row in predictions if row.role == "test"]) > 0.85


def test_daily_model_trains_on_highest_volume_streamed_day(spark, tables):
    predictions = models.stream_to_daily_model(spark, tables).collect()
    assert {row.arrival_day for row in predictions} == {"2024-06-22"} and len(
        predictions
    ) == 201
    assert area([row for row in predictions if row.role == "test"]) > 0.85


def test_batches_cover_pairs_in_released_chunks(spark, tables):
    batched_rows = pairs.distinct_batches(spark, tables).collect()
    assert Counter(row.chunk_id for row in batched_rows) == {0: 298, 1: 300}
    batch_sizes = Counter(row[1:] for row in batched_rows if row.batch_no is not None)
    assert batch_sizes == {
        (chunk_id, batch_no): 8 for chunk_id in (0, 1) for batch_no in range(37)
    }


def test_text_encoder_learns_token_to_film_mapping(spark, tables):
    ranks = pairs.train_text_pair_encoder(spark, tables).collect()
    assert len(ranks) == 622 - 4 * 622 // 5
    assert fmean(row.own_rank == 1 for row in ranks) > 0.9
