"""Compute the exact rank of each review's true film among all films.

Exact ranking needs the cosine similarity of every review-film pair. To avoid materializing a cross
join, tasks compute similarities as matrix products and emit only a count per review.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import digest
from starsift.ml.arrays import to_matrix, l2_normalize
from starsift.operators.skew import salted_join
from starsift.session import materialize

# Cosine similarities within this tolerance count as ties.
TOLERANCE = 1e-9

# Broadcast up to this many films. Above that, cogroup films and reviews in tiles of this size.
TILE_ROWS = 50_000

_COSINES_PER_STEP = 1 << 22


def rank_true_matches(
    reviews_df: DataFrame,
    films_df: DataFrame,
    ties_win: bool,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``msg_offset``, ``movie`` and ``own_rank`` per review, ranking by cosine similarity.

    Both inputs need an ``embedding`` column, and ``films_df`` has one row per ``movie``. The true
    film ranks ahead of tied films if ``ties_win`` is set, and behind them otherwise.
    """
    join_key = digest("movie").alias("film")
    films_df = materialize(films_df.select(join_key, F.col("embedding").alias("own")))
    reviews_df = reviews_df.select("msg_offset", "movie", "embedding", join_key)
    margin = TOLERANCE if ties_win else -TOLERANCE
    film_count = films_df.count()
    if 0 < film_count <= tile_rows:
        counts_df = _count_by_broadcast(reviews_df, films_df, margin)
    else:
        counts_df = _count_by_tiles(
            materialize(reviews_df), films_df, margin, film_count, tile_rows
        )
    return counts_df.selectExpr(
        "msg_offset", "movie", f"int(ahead + {int(ties_win)}) AS own_rank"
    )


def _count_by_broadcast(
    reviews_df: DataFrame, films_df: DataFrame, margin: float
) -> DataFrame:
    film_matrix = to_matrix(films_df.select("own").toArrow()["own"])
    broadcast_films = films_df.sparkSession.sparkContext.broadcast(film_matrix)

    @F.arrow_udf("bigint")
    def count_ahead(embeddings: pa.Array, true_embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _count_higher_ranked(
                embeddings, true_embeddings, broadcast_films.value, margin
            )
        )

    return reviews_df.join(F.broadcast(films_df), "film").withColumn(
        "ahead", count_ahead("embedding", "own")
    )


def _count_by_tiles(
    reviews_df: DataFrame,
    films_df: DataFrame,
    margin: float,
    film_count: int,
    tile_rows: int,
) -> DataFrame:
    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({key}), {tile_counts[hash_axis]}) AS {hash_axis}",
            f"explode(sequence(0L, {tile_counts[replicated_axis] - 1})) AS {replicated_axis}",
        ).groupBy("band", "block")

    def count_tile(reviews: pa.Table, candidates: pa.Table) -> pa.Table:
        counts = np.zeros(len(reviews), np.int64)
        if len(reviews) and len(candidates):
            counts = _count_higher_ranked(
                reviews["embedding"],
                reviews["own"],
                to_matrix(candidates["rival"]),
                margin,
            )
        return reviews.select(["msg_offset", "movie"]).append_column(
            "ahead", pa.array(counts)
        )

    row_counts = {"band": reviews_df.count(), "block": film_count}
    tile_counts = {
        axis: max(1, math.ceil(count / tile_rows)) for axis, count in row_counts.items()
    }
    matched_df = salted_join(reviews_df, films_df, "film", ["msg_offset"]).drop("film")
    candidates_df = films_df.selectExpr("film AS rival_film", "own AS rival")
    return (
        group_by_tile(matched_df, "msg_offset", "band", "block")
        .cogroup(group_by_tile(candidates_df, "rival_film", "block", "band"))
        .applyInArrow(count_tile, "msg_offset bigint, movie string, ahead bigint")
        .groupBy("msg_offset", "movie")
        .agg(F.sum("ahead").alias("ahead"))
    )


def _count_higher_ranked(
    embeddings: pa.Array,
    true_embeddings: pa.Array,
    film_matrix: np.ndarray,
    margin: float,
) -> np.ndarray:
    """Count, per review, films whose cosine similarity exceeds the true film's plus ``margin``."""
    review_matrix, film_matrix = (
        l2_normalize(to_matrix(embeddings)),
        l2_normalize(film_matrix).T,
    )
    thresholds = (review_matrix * l2_normalize(to_matrix(true_embeddings))).sum(
        axis=1, keepdims=True
    ) + margin
    batch_size = max(1, _COSINES_PER_STEP // film_matrix.shape[1])
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(review_matrix), batch_size)
    )
    return np.concatenate(
        [
            (review_matrix[batch] @ film_matrix > thresholds[batch]).sum(axis=1)
            for batch in batches
        ]
    )
