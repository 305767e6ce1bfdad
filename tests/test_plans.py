"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from starsift.operators import catalogue, paging, reviews
from starsift.plans import lake, pairs, text, training_sets
from starsift.session import materialize, settings
from starsift.sources import tables
from starsift.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def as_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(tables, "_SPREAD_BYTES_PER_SLOT", 0)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_table_conf):
        yield


def test_speed_layer_is_single_pass_without_shuffles_or_python_udfs(spark, sample_dir):
    cleaned_df = reviews.clean_messages(read_table(spark, sample_dir, "raw_messages"))
    plan = physical_plan(
        reviews.encode_processed(
            reviews.filter_by_min_tokens(reviews.tokenize(cleaned_df))
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert [plan.count(expr) for expr in ("parseJson", "split(", "regexp_extract")] == [
        1,
        1,
        1,
    ]


def test_harvest_scans_and_parses_each_response_once(spark, sample_dir, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        paging, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    keys_df = spark.sql(
        "SELECT 'a' AS category, '1' AS category_key, '1' AS product_key"
    )
    listings_df = read_table(spark, sample_dir, "listing_responses")
    pages_df = read_table(spark, sample_dir, "review_responses")
    results = [
        catalogue.extract_listed_products(keys_df, listings_df),
        catalogue.extract_product_reviews(keys_df, pages_df, ["category"]),
    ]
    for parsed_df, result in zip(materialized_dfs, results, strict=True):
        plans = physical_plan(parsed_df) + physical_plan(result)
        assert (plans.count("parseJson"), plans.count("_responses.parquet")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(training_sets.keyed_training_set(spark, sample_dir))
    assert "IsNotNull(rating)" in re.search(r"PushedFilters: \[.*?\]", plan)[0]
    assert "ReadSchema: struct<review_id:bigint,content:string,rating:int>" in plan


def test_chunking_scans_twice_and_avoids_global_ranking_window(spark, sample_dir):
    chunks_df = pairs.count_chunks(spark, sample_dir)
    chunks_df.collect()
    plan = physical_plan(chunks_df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2
    assert "windowspecdefinition(msg_offset" not in plan


def test_keyword_top_k_limit_is_applied_before_final_shuffle(spark, sample_dir):
    plan = physical_plan(text.product_keywords(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        text.idf_weights,
        text.approx_frequent_terms,
        training_sets.evaluate_baseline_scores,
    ],
)
def test_totals_reuse_input_scan(spark, sample_dir, query):
    result = query(spark, sample_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    final_plan = re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)
    assert len(re.findall(r"FileScan .*review_lake", final_plan)) == 1
