"""Test skew handling for hot sources, hot buckets and duplicates, even without broadcast joins."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.llm import corpus as shared
from starsift.llm import mixing
from starsift.llm.components import connected_components
from starsift.llm.simhash import cluster_fingerprints
from starsift.operators import skew
from starsift.session import materialize, settings
from tests.llm import brute_force
from tests.llm.corpora import create_corpus_df, row
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def stored_by_task(spark, monkeypatch):
    """Capture the rows that each task writes to a scratch table."""
    rows_by_task = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        rows_by_task.extend(
            pq.read_table(path).to_pylist() for path in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(shared, "materialize", materialize_spy)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    with settings(spark, LARGE_TABLE_CONF):
        yield rows_by_task


def test_hot_source_meets_target_and_is_split_across_tasks(spark, stored_by_task):
    rows = [
        row(n, "two words", source=None if n % 4 else f"site {n}") for n in range(1200)
    ]
    docs_df = create_corpus_df(spark, rows).repartition(8)
    config = mixing.MixConfig(F.lit(1))
    shared.settle(mixing._with_targets(docs_df, config).rows)
    report_df = mixing.build_mix_report(docs_df, config)
    assert collect_sorted_rows(report_df.select("doc_id", "taken")) == [
        (n, 2) for n in range(1200)
    ]
    assert max(map(len, stored_by_task)) < 400


def test_hot_bucket_is_counted_and_split_across_tasks(spark, stored_by_task):
    rng = random.Random(0)
    every_third_bit = sum(1 << bit for bit in range(0, 64, 3))
    originals = [rng.getrandbits(64) & ~every_third_bit for _ in range(300)]
    fingerprints = {*originals, *(value ^ 2 for value in originals)}
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    assert collect_sorted_rows(
        cluster_fingerprints(fingerprints_df, 2, max_bucket=64)
    ) == sorted(
        (value, min(group))
        for value, group in brute_force.hamming_groups(fingerprints, 2).items()
    )
    hot_bucket_counts = [
        sum(
            r.get("mask") == every_third_bit - 2**64 and "fingerprint" in r
            for r in rows
        )
        for rows in stored_by_task
    ]
    assert sum(hot_bucket_counts) == 600 and max(hot_bucket_counts) < 200


def test_salting_high_degree_nodes_preserves_connectivity(spark, stored_by_task):
    edges = [(leaf, 0) for leaf in range(1, 100)] + [
        (500, leaf) for leaf in range(99, 200)
    ]
    components_df = connected_components(create_df(spark, "high long, low long", edges))
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in [*range(200), 500]
    ]


def test_duplicates_are_partially_aggregated_before_shuffle(spark):
    counts = {(None, None): 7, (1, "a"): 50, (1, "b"): 1, (2, "a"): 1}
    docs_df = create_corpus_df(spark, [row(*doc) for doc in Counter(counts).elements()])
    deduplicated_df = shared.deduplicate_with_counts(docs_df)
    assert collect_sorted_rows(
        deduplicated_df.select("row.doc_id", "row.text", "copies")
    ) == sort_rows((*doc, count) for doc, count in counts.items())
    assert "partial_count" in physical_plan(deduplicated_df).partition("Exchange")[2]


def test_deduplication_skips_shuffle_when_ids_are_unique(spark):
    deduplicated_df = shared.deduplicate_with_counts(
        create_corpus_df(spark, [row(n, "copy") for n in (None, 1, 2)])
    )
    assert collect_sorted_rows(deduplicated_df.select("row.doc_id", "copies")) == [
        (None, 1),
        (1, 1),
        (2, 1),
    ]
    assert "Exchange" not in physical_plan(deduplicated_df)
