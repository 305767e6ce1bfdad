"""Approximate maximum inner product search using multi-probe p-stable LSH.

Every row is hashed into a few tables, and each query probes nearby buckets in order of estimated
success probability. Spark co-groups rows and probes by bucket, the candidates are scored exactly,
and the results are merged across tables. The bucket width and the number of probes are tuned by
measuring recall against an exact search on a bounded sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import Batches, find_group_starts
from starsift.llm.corpus import settle
from starsift.llm.p_stable import (
    HashTable,
    lift_queries,
    lift_rows,
    count_required_probes,
)
from starsift.llm.reranking import find_top_k_in_tile, to_padded_matrix
from starsift.session import shuffle_width

# A task scores at most this many vector components against about this many queries.
_TILE_VALUES = 1 << 22
_TILE_QUERIES = 2048
_QUERIES_PER_STEP = 256

_ROWS_PER_BUCKET = 64
_WIDTH_PER_DISTANCE = 2.5

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class TuningConfig:
    """Settings for tuning the probe count to reach ``recall`` on ``sample_queries`` queries.

    The bucket width is increased until the target is reached within ``max_probes`` per table.
    """

    tables: int = 4
    recall: float = 0.97
    sample_queries: int = 128
    max_probes: int = 512
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches the row with its own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact ``score`` in double precision.
    Ties go to the smaller id. Queries with fewer than ``k`` candidates fall back to exact search.

    A row is dropped if its id is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. Empty input returns no rows. Other columns are ignored.
    """
    space, valid_queries = _VectorSpace.of(vectors, queries)
    if not space.count:
        return _merge_top_k(_search_all(space, valid_queries, k), k)
    tables, num_probes = _tune_hash_tables(space, valid_queries, k, tuning)
    top_k = settle(
        _merge_top_k(_search(space, valid_queries, tables, num_probes, k), k)
    )
    complete_ids = top_k.filter(F.col("rank") == k).selectExpr("query_id AS id")
    fallback_queries = settle(valid_queries.join(complete_ids, "id", "left_anti"))
    if fallback_queries.isEmpty():
        return top_k
    return _merge_top_k(
        top_k.drop("rank").unionByName(_search_all(space, fallback_queries, k)), k
    )


def find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like ``find_nearest_neighbours``, but exact: score all queries against all rows, in tiles."""
    return _merge_top_k(_search_all(*_VectorSpace.of(vectors, queries), k), k)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    total = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


@dataclass(frozen=True)
class _VectorSpace:
    """Materialized valid rows (``id``, ``vector``) with their count, dimensions and maximum norm."""

    rows: DataFrame
    count: int
    dimensions: int
    longest: float

    @classmethod
    def of(
        cls, vectors: DataFrame, queries: DataFrame
    ) -> tuple[_VectorSpace, DataFrame]:
        rows = settle(_get_valid_vectors(vectors))
        valid_queries = settle(_get_valid_vectors(queries))
        norm = F.expr("sqrt(aggregate(vector, 0d, (sum, x) -> sum + double(x) * x))")
        max_size = F.max(F.size("vector"))
        count, dimensions, max_norm = rows.agg(
            F.count("*"), max_size, F.max(norm)
        ).first()
        dimensions = max(dimensions or 1, valid_queries.agg(max_size).first()[0] or 1)
        return cls(rows, count, dimensions, max_norm or 1.0), valid_queries


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.max("embedding").alias("vector"))


def _tune_hash_tables(
    space: _VectorSpace, queries: DataFrame, k: int, tuning: TuningConfig
) -> tuple[list[HashTable], int]:
    sample = settle(
        queries.orderBy(F.xxhash64("id"), "id").limit(tuning.sample_queries)
    )
    exact = _merge_top_k(_search_all(space, sample, k), k)
    ground_truth = settle(exact.join(sample.toDF("query_id", "query"), "query_id"))
    pairs = (
        space.rows.toDF("vec_id", "vector")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    if not pairs.num_rows:
        return [_build_single_bucket_table(space)], 1
    _, first_indices, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    query_points = lift_queries(
        to_padded_matrix(pairs["query"].take(first_indices), space.dimensions)
    )
    neighbour_points = lift_rows(
        to_padded_matrix(pairs["vector"], space.dimensions), space.longest
    )

    distance = np.quantile(
        np.linalg.norm(query_points[query_indices] - neighbour_points, axis=1), 0.9
    )
    width = _WIDTH_PER_DISTANCE * max(distance, 1e-6)
    num_hashes = max(2, math.ceil(math.log2(space.count / _ROWS_PER_BUCKET)))
    while True:
        seeds = ((tuning.seed, table_index) for table_index in range(tuning.tables))
        tables = [
            HashTable.draw(space.dimensions + 1, num_hashes, width, seed)
            for seed in seeds
        ]
        required_probes = np.sort(
            count_required_probes(
                tables, query_points, query_indices, neighbour_points, tuning.max_probes
            )
        )
        num_probes = required_probes[
            math.ceil(tuning.recall * len(required_probes)) - 1
        ]
        if math.isfinite(num_probes):
            return tables, int(num_probes)
        width *= 1.25


def _build_single_bucket_table(space: _VectorSpace) -> HashTable:
    return HashTable.draw(space.dimensions + 1, hashes=0, width=1.0, seed=(0, 0))


def _search_all(space: _VectorSpace, queries: DataFrame, k: int) -> DataFrame:
    return _search(space, queries, [_build_single_bucket_table(space)], 1, k)


def _search(
    space: _VectorSpace,
    queries: DataFrame,
    tables: list[HashTable],
    num_probes: int,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every tile that it probes.

    A table's buckets are partitioned into cells of about half a tile, so a query is shuffled once
    per cell rather than once per bucket. To handle skew, a cell with a hot bucket has its rows
    salted by ``part``, and one with many queries has them salted by ``turn``. A tile is one
    (``part``, ``turn``) pair.
    """
    dimensions = space.dimensions
    rows_per_tile = max(1, _TILE_VALUES // dimensions)
    num_cells = 2 * space.count // rows_per_tile + 1
    index = _index(space, tables, num_cells)
    probes = settle(_plan_probes(queries, tables, num_probes, num_cells, dimensions))

    cell_keys = ["table", "cell"]
    row_salt_counts = index.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("parts")
    )
    query_salt_counts = probes.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / _TILE_QUERIES).alias("turns")
    )
    salt_counts = settle(row_salt_counts.join(query_salt_counts, cell_keys))
    num_partitions = shuffle_width(space.rows)

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
        tile_keys = [*cell_keys, "part", "turn"]
        return (
            df.join(salt_counts, cell_keys)
            .withColumn(salt_col, F.pmod(F.xxhash64("id"), f"{salt_col}s"))
            .withColumn(
                replicate_col, F.expr(f"explode(sequence(0, {replicate_col}s - 1))")
            )
            .drop("parts", "turns")
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def rerank(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return find_top_k_in_tile(tile_rows, tile_queries, dimensions, k)

    tiles = group_by_tile(index, "part", "turn").cogroup(
        group_by_tile(probes, "turn", "part")
    )
    return tiles.applyInArrow(rerank, _CANDIDATE_SCHEMA)


def _index(space: _VectorSpace, tables: list[HashTable], num_cells: int) -> DataFrame:
    dimensions = space.dimensions
    max_norm = space.longest

    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        points = lift_rows(to_padded_matrix(vectors, dimensions), max_norm)
        bucket_ids = np.column_stack(
            [table.buckets(points) for table in tables]
        ).ravel()
        return pa.FixedSizeListArray.from_arrays(bucket_ids, len(tables)).cast(
            pa.list_(pa.int64())
        )

    hashed = space.rows.select(
        "*", F.posexplode(compute_buckets("vector")).alias("table", "bucket")
    )
    return hashed.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))


def _plan_probes(
    queries: DataFrame,
    tables: list[HashTable],
    num_probes: int,
    num_cells: int,
    dimensions: int,
) -> DataFrame:
    """Return one row per query and cell, with that cell's ``buckets`` to search in probe order."""

    def generate_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERIES_PER_STEP):
                block = batch.slice(start, _QUERIES_PER_STEP)
                points = lift_queries(to_padded_matrix(block["vector"], dimensions))
                for table_index, table in enumerate(tables):
                    yield _group_probes_by_cell(
                        block, table_index, table.probes(points, num_probes), num_cells
                    )

    schema = f"{queries.schema.toDDL()}, table int, cell long, buckets array<long>"
    return queries.mapInArrow(generate_probes, schema)


def _group_probes_by_cell(
    block: pa.RecordBatch, table_index: int, probes: np.ndarray, num_cells: int
) -> pa.RecordBatch:
    buckets = np.take_along_axis(
        probes, np.argsort(probes % num_cells, kind="stable"), axis=1
    ).ravel()
    query_indices = np.arange(len(buckets)) // probes.shape[1]
    starts = np.unique(find_group_starts(query_indices, buckets % num_cells))
    offsets = np.append(starts, len(buckets)).astype(np.int32)
    return (
        block.take(query_indices[starts])
        .append_column("table", pa.array(np.full(len(starts), table_index, np.int32)))
        .append_column("cell", pa.array(buckets[starts] % num_cells))
        .append_column("buckets", pa.ListArray.from_arrays(offsets, buckets))
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the candidates from all tables. Spark applies the limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(window))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
