"""Exact inner-product reranking within a bounded tile of indexed rows and the queries probing it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import expand_counts, find_group_starts

_SCORES_PER_STEP = 1 << 21


def find_top_k_in_tile(
    rows: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` rows from the ``buckets`` it probes, excluding self-matches.

    Scores are summed in dimension order, so a pair gets an identical score in every tile.
    """
    rows = _limit_duplicate_vectors(rows.sort_by("id"), dimensions, k + 1).sort_by(
        "bucket"
    )
    ids = rows["id"].to_numpy()
    vectors = to_padded_matrix(rows["vector"], dimensions)
    query_ids = queries["id"].to_numpy()
    query_vectors = to_padded_matrix(queries["vector"], dimensions)
    # Matrix products have no fixed rounding order, so they only select candidates, with a tolerance.
    tolerance = (
        1e-9
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )

    top_scores = np.full((len(query_vectors), k), -np.finfo(float).max)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for batch, start, stop in _iter_bucket_probes(
        rows["bucket"].to_numpy(), queries["buckets"]
    ):
        scores = query_vectors[batch] @ vectors[start:stop].T
        scores[query_ids[batch, None] == ids[start:stop]] = -np.inf
        top_scores[batch] = np.partition(np.hstack([top_scores[batch], scores]), -k)[
            :, -k:
        ]
        batch_pos, row_idx = np.nonzero(
            scores >= (top_scores[batch, 0] - tolerance[batch])[:, None]
        )
        candidates.append(
            (batch[batch_pos], start + row_idx, scores[batch_pos, row_idx])
        )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    meets_cutoff = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
    query_idx = query_idx[meets_cutoff]
    row_idx = row_idx[meets_cutoff]

    scores = np.zeros(len(query_idx))
    for dimension in range(dimensions):
        scores += query_vectors[query_idx, dimension] * vectors[row_idx, dimension]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - find_group_starts(query_idx[order]) < k]
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    ).take(top_k)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _limit_duplicate_vectors(
    rows: pa.Table, dimensions: int, max_copies: int
) -> pa.Table:
    """Keep the first ``max_copies`` of each vector. Duplicates tie, so later ones never rank."""
    vector_bytes = (
        to_padded_matrix(rows["vector"], dimensions).view(f"V{8 * dimensions}").ravel()
    )
    order = np.argsort(vector_bytes, kind="stable")
    return rows.take(
        order[
            np.arange(len(order)) - find_group_starts(vector_bytes[order]) < max_copies
        ]
    )


def _iter_bucket_probes(
    buckets: np.ndarray, probes: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield each bucket's query indices and row range in bounded batches, earliest probes first."""
    query_idx, probe_rank = expand_counts(pc.list_value_length(probes).to_numpy())
    probed_buckets = pc.list_flatten(probes).to_numpy()
    order = np.lexsort((probe_rank, probed_buckets))
    bucket_ids, starts, counts = np.unique(
        probed_buckets[order], return_index=True, return_counts=True
    )
    row_starts = np.searchsorted(buckets, bucket_ids)
    row_stops = np.searchsorted(buckets, bucket_ids, "right")
    for i in np.argsort(probe_rank[order[starts]], kind="stable"):
        if bucket_size := row_stops[i] - row_starts[i]:
            bucket_queries = query_idx[order[starts[i] : starts[i] + counts[i]]]
            batch_size = max(1, _SCORES_PER_STEP // bucket_size)
            for offset in range(0, len(bucket_queries), batch_size):
                yield bucket_queries[offset : offset + batch_size], row_starts[
                    i
                ], row_stops[i]
