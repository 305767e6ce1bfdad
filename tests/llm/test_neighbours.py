"""Test multi-probe LSH ordering and inner product search against brute-force results."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import neighbours, queries
from starsift.llm.neighbours import (
    TuningConfig,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from starsift.llm.p_stable import HashTable, count_required_probes
from starsift.ml.arrays import l2_normalize
from tests.support import create_df, collect_sorted_rows, read_table_rows


def table(spark, rows):
    vectors_df = create_df(spark, "vec_id long, embedding array<float>", rows)
    return vectors_df.withColumns(
        {name: F.lit(1) for name in ("id", "vector", "score", "rank")}
    )


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def brute_force_knn(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = (
            (-inner_product(query, vector), n) for n, vector in rows if n != query_id
        )
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def generate_clustered_vectors(count, dimensions=16):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, dimensions))
    points = centres[rng.integers(0, 40, count)] + 0.2 * rng.normal(
        size=(count, dimensions)
    )
    return (points * rng.uniform(0.3, 3, (count, 1))).astype(np.float32)


def test_probes_are_ordered_by_boundary_distance():
    hash_table = HashTable.draw(5, hashes=4, width=1.5, seed=(1, 2))
    points = np.random.default_rng(0).normal(size=(20, 5))
    for point, probes in zip(points, hash_table.probes(points, 30)):
        bins, offsets = np.divmod(point @ hash_table.directions + hash_table.shifts, 1)

        def score_perturbation(perturbation):
            return sum(
                {-1: x, 0: 0, 1: 1 - x}[step] ** 2
                for step, x in zip(perturbation, offsets)
            )

        best_perturbations = sorted(
            product((-1, 0, 1), repeat=4), key=score_perturbation
        )[:30]
        assert (
            probes.tolist()
            == (
                (bins.astype(np.int64) + best_perturbations) @ hash_table.strides
            ).tolist()
        )


def test_clustered_data_reaches_high_recall_with_few_candidates():
    points = l2_normalize(generate_clustered_vectors(4000).astype(float))
    nearest = np.argsort(-points[:100] @ points.T)[:, 1]
    tables = [HashTable.draw(16, hashes=8, width=1.0, seed=(0, n)) for n in range(4)]
    required_probes = count_required_probes(
        tables, points[:100], np.arange(100), points[nearest], 10
    )
    buckets = tables[0].buckets(points)
    candidate_fractions = [
        np.isin(buckets, probes).mean() for probes in tables[0].probes(points[:9], 10)
    ]
    assert (
        np.isfinite(required_probes).mean() >= 0.9 and max(candidate_fractions) < 0.05
    )


@pytest.mark.parametrize("small_tiles", [False, True])
def test_search_handles_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch, small_tiles
):
    if small_tiles:
        monkeypatch.setattr(neighbours, "_TILE_VALUES", 16 * 150)
        monkeypatch.setattr(neighbours, "_TILE_QUERIES", 25)
    points = generate_clustered_vectors(900)
    points[::3] = 3 * points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows)
    queries_df = table(spark, rows[::14])
    exact_df = find_exact_neighbours(vectors_df, queries_df, 10).cache()
    assert collect_sorted_rows(exact_df) == brute_force_knn(rows, rows[::14], 10)
    approx_df = find_nearest_neighbours(
        vectors_df, queries_df, 10, TuningConfig(sample_queries=30)
    )
    assert approx_df.count() == exact_df.count() and recall(approx_df, exact_df) >= 0.9
    assert all(
        r.score == inner_product(rows[r[0]][1], rows[r[2]][1])
        for r in approx_df.collect()
    )
    exact_df.unpersist()


def test_search_ignores_invalid_vectors_and_is_exact_with_few_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-4.0, 0.5]),
        (3, [1.0, 0.0]),
        (4, [2.0]),
        (-7, [0.0, 1.0, 8.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (4, [1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    result_df = find_nearest_neighbours(
        table(spark, rows), table(spark, rows), 20, TuningConfig(recall=0.1)
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(valid_rows, valid_rows, 20)


@pytest.mark.parametrize(("stored", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_result_is_empty_without_candidates_or_queries(spark, stored, asking):
    rows = [(1, [1.0, 2.0])]
    assert find_nearest_neighbours(
        table(spark, rows * stored), table(spark, rows * asking), 3
    ).isEmpty()


def test_search_has_high_recall_on_sample_embeddings(spark, sample_dir):
    rows = [
        (r["vec_id"], r["embedding"]) for r in read_table_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_knn(rows, [r for r in rows if r[0] % 20 == 0], 20)
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir))
    assert [r[:2] for r in actual] == [r[:2] for r in expected]
    true_positives = {(q, *hit) for q, _, *hit in actual} & {
        (q, *hit) for q, _, *hit in expected
    }
    assert len(true_positives) >= 0.95 * len(expected)
