"""Test the Bradley-Terry quality ranker and its quantile threshold."""

from statistics import fmean

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.quality import (
    fit_bradley_terry,
    fit_ranker,
    grade_documents,
    sample_preference_pairs,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    create_corpus_df,
    documents,
    generate_prose,
    row,
    write_corpus,
)
from tests.support import create_df, physical_plan, collect_sorted_rows, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(n):
    """Generate deliberately corrupted synthetic text."""
    text = generate_prose(n, 60)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "$$$ "),
        "buy " * (40 + n),
    ][n % 3]


HIGH_QUALITY_DOCS = documents([generate_prose(n, 30 + n) for n in range(90)])
LOW_QUALITY_DOCS = documents(
    [generate_corrupted_text(n) for n in range(30)], first_id=100
)
SEED_LABELS = [(doc[0], 1) for doc in HIGH_QUALITY_DOCS[::2]] + [
    (doc[0], 0) for doc in LOW_QUALITY_DOCS[::2]
]


def get_passing_ids(grading):
    return [
        doc_id
        for doc_id, _, score in collect_sorted_rows(grading.scores())
        if score >= 0.5
    ]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        feature_diffs * np.where(first_wins, 1, -1)[:, None], penalty=1e-8
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_ranker_learns_from_preference_pairs_alone(spark):
    docs_df = create_corpus_df(
        spark, documents([generate_prose(n, 50) + "7" * 10 * n for n in range(12)])
    )
    pairs = [(n, n + 2) for n in range(0, 10, 2)] + [(0, 999), (None, 1)]
    ranker = fit_ranker(docs_df, create_df(spark, "better long, worse long", pairs))
    strengths = dict(docs_df.select("doc_id", ranker.strength()).collect())
    assert strengths[1] > strengths[5] > strengths[11]


def test_sampled_pairs_are_bounded_and_prefer_high_quality_docs(spark):
    pairs_df = sample_preference_pairs(
        create_corpus_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        create_df(spark, LABEL_SCHEMA, SEED_LABELS),
        10,
        rivals=2,
    )
    assert (
        pairs_df.count()
        == pairs_df.filter("better < 100 AND worse >= 100").count()
        == 20
    )


def test_unlabelled_low_quality_docs_are_rejected_without_shuffle(spark):
    docs_df = create_corpus_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    grading = grade_documents(docs_df, create_df(spark, LABEL_SCHEMA, SEED_LABELS))
    accepted_df = grading.accepted(docs_df)
    assert (
        get_passing_ids(grading)
        == [r[0] for r in collect_sorted_rows(accepted_df)]
        == list(range(90))
    )
    assert "Exchange" not in physical_plan(accepted_df)
    assert_keeps_columns(accepted_df, docs_df)


def test_graded_rows_are_filtered_without_rescoring(spark):
    docs_df = create_corpus_df(
        spark,
        HIGH_QUALITY_DOCS
        + LOW_QUALITY_DOCS
        + EDGE_CASE_ROWS
        + [row(1, generate_corrupted_text(1)), row(None, generate_corrupted_text(2))],
    )
    grading = grade_documents(docs_df, create_df(spark, LABEL_SCHEMA, SEED_LABELS))
    filtered_df = grading.without_rejected(docs_df)
    assert "EvalPython" not in physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        grading.accepted(docs_df)
    )
    assert_keeps_columns(filtered_df, docs_df)


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_rejects_requested_fraction_of_rows(spark, share):
    grading = grade_documents(
        create_corpus_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        create_df(spark, LABEL_SCHEMA, SEED_LABELS),
        share,
    )
    assert len(get_passing_ids(grading)) == 120 * (1 - share)


def test_edge_case_rows_are_scored_and_blank_texts_rank_last(spark):
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [*SEED_LABELS, *SEED_LABELS, (None, 1), (1, None), (10**6, 1), (777, 0)],
    )
    scores_df = grade_documents(
        create_corpus_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS),
        labels_df,
    ).scores(0.7)
    ranked = collect_sorted_rows(scores_df.select("score", "doc_id"))
    assert (
        len(ranked) == 120 + len(EDGE_CASE_ROWS)
        and 0 <= ranked[0][0] <= ranked[-1][0] <= 1
    )
    assert [doc_id for _, doc_id in ranked[:3]] == [-(2**63), -5, -4]
    assert len({score for score, doc_id in ranked if doc_id == 10**6}) == 1


@pytest.mark.parametrize(
    ("labels", "passing"), [([], 90), ([(1, 1)], 90), ([(1, 0)], 0)]
)
def test_all_docs_tie_when_a_label_class_is_missing(spark, labels, passing):
    grading = grade_documents(
        create_corpus_df(spark, HIGH_QUALITY_DOCS),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert len(get_passing_ids(grading)) == passing


def test_empty_input_produces_no_scores(spark):
    assert (
        grade_documents(
            create_corpus_df(spark, []), create_df(spark, LABEL_SCHEMA, SEED_LABELS)
        )
        .scores()
        .isEmpty()
    )


def test_held_out_docs_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {r["doc_id"]: r["quality"] for r in read_table_rows(sample_dir, "labels")}
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    held_out = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction, _ in scored_rows
        if is_held_out
    }
    assert (
        fmean(labels[doc_id] == held_out[doc_id] for doc_id in held_out.keys() & labels)
        > 0.97
    )

    sample_docs = [
        row(doc["doc_id"], doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    write_corpus(tmp_path, sample_docs, (labels | dict.fromkeys(held_out, 0)).items())
    assert (
        collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scored_rows
    )
