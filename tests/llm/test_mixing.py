"""Test source mixing against a pure Python implementation of weighted fair queueing."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starsift.llm import lots, queries
from starsift.llm.corpus import row_key
from starsift.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_documents,
    build_mix_report,
    named_weights,
)
from starsift.session import settings
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    create_corpus_df,
    documents,
    generate_prose,
    row,
)
from tests.support import sort_rows, physical_plan, collect_sorted_rows

SOURCES = ["b", "b", "b", "a", "a", None, "é", "Z", "b", "b", "a"]
ROWS = [
    row(n, generate_prose(n, 3 + n % 17), source=SOURCES[n % len(SOURCES)])
    for n in range(400)
]


def expected_targets(rows, weight_cycle, share, epochs):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[n % len(weight_cycle)]
        for n, source in enumerate(sorted_sources)
    }
    budget, capped_targets = share * sizes.total(), {}
    while True:
        words_per_weight = (budget - sum(capped_targets.values())) / (
            sum(weights.values()) or 1
        )
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = epochs * sizes[source]
            del weights[source]


def served(docs_df, targets, budget, epochs):
    shuffled_docs = docs_df.orderBy(F.xxhash64(F.lit(0), row_key("source"))).collect()
    entries, cumulative_words = [], Counter()
    for doc in shuffled_docs * epochs:
        if size := len(words(doc.text)):
            cumulative_words[doc.source] += size
            finish_time = cumulative_words[doc.source] / targets[doc.source]
            entries.append(
                (finish_time, doc.source is not None, doc.source, size, doc.doc_id)
            )
    position, doc_ids = 0, []
    for *_, size, doc_id in sorted(entries):
        doc_ids += [doc_id] * (position + size / 2 < budget)
        position += size
    return doc_ids


@pytest.mark.parametrize(
    ("rows", "share", "epochs"),
    [(ROWS, 1.5, 2), (ROWS, 0.4, 1), (ROWS[:40] + EDGE_CASE_ROWS, 1.5, 2)],
)
def test_mix_matches_fair_queue_order_up_to_budget(spark, rows, share, epochs):
    docs_df = create_corpus_df(spark, rows)
    config = MixConfig(cycling_weights([3, 1, 2]), share, epochs)
    report_rows = build_mix_report(docs_df, config).collect()
    targets = {r.source: r.target for r in report_rows}
    assert targets == pytest.approx(expected_targets(rows, [3, 1, 2], share, epochs))
    sizes = sort_rows((doc_id, len(words(text))) for doc_id, text, *_ in rows)
    assert sort_rows((r.doc_id, r.size) for r in report_rows) == sizes

    expected = served(docs_df, targets, share * sum(size for _, size in sizes), epochs)
    mixed_df = mix_documents(docs_df.repartition(5), config)
    assert [r.doc_id for r in mixed_df.collect()] == expected
    assert Counter(r.doc_id for r in report_rows for _ in range(r.copies)) == Counter(
        expected
    )
    assert all(r.taken == r.copies * r.size <= epochs * r.size for r in report_rows)
    assert_keeps_columns(mixed_df, docs_df)


def test_duplicates_are_interleaved_with_other_rows(spark, monkeypatch):
    monkeypatch.setattr(lots, "LOT_ROWS", 4)
    rows = (
        documents([generate_prose(n, 5) for n in range(400)])
        + [row(-1, generate_prose("crowd", 5))] * 200
    )
    mixed_ids = [
        r.doc_id
        for r in mix_documents(
            create_corpus_df(spark, rows), MixConfig(F.lit(1))
        ).collect()
    ]
    assert Counter(mixed_ids) == Counter(doc_id for doc_id, *_ in rows)
    assert max(len(list(run)) for _, run in groupby(mixed_ids)) <= 20


def test_weights_are_assigned_round_robin_across_partitions(spark):
    rows = [
        row(n, generate_prose(n, 9), source=f"{n * 7 % 300}é" if n else None)
        for n in range(300)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = build_mix_report(
            create_corpus_df(spark, rows), queries.production_mix()
        )
    targets = dict(report_df.select("source", "target").collect())
    assert targets == pytest.approx(expected_targets(rows, [3, 1, 2], 1.5, 2))


def test_unlisted_sources_are_excluded_and_excess_budget_uses_all_epochs(spark):
    report_df = build_mix_report(
        create_corpus_df(spark, ROWS), MixConfig(named_weights({"a": 1, None: 5}), 9, 3)
    )
    copies = dict(report_df.select("source", "copies").distinct().collect())
    assert copies == {"a": 3, None: 3, "b": 0, "é": 0, "Z": 0}


def test_finish_time_ties_are_broken_by_source(spark):
    rows = documents(["x y"] * 3, 0, source="b") + documents(["x y"] * 3, 3, source="a")
    mixed_df = mix_documents(create_corpus_df(spark, rows), MixConfig(F.lit(1)))
    assert [r.source for r in mixed_df.collect()] == ["a", "b"] * 3


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_mix_is_empty_when_corpus_has_no_words(spark, texts):
    docs_df = create_corpus_df(spark, documents(texts))
    report_df = build_mix_report(docs_df, queries.production_mix())
    assert collect_sorted_rows(report_df.select("target", "taken")) == [(0, 0)] * len(
        texts
    )
    assert mix_documents(docs_df, queries.production_mix()).isEmpty()


def test_sample_mix_approximates_targets_without_python_udfs(spark, sample_dir):
    report_df = queries.source_mix(spark, sample_dir)
    source_stats = (
        report_df.groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert all(
        abs(selected_words - target) <= max_size
        for _, target, selected_words, max_size in source_stats
    )
    assert "Python" not in physical_plan(report_df) and "Arrow" not in physical_plan(
        report_df
    )
