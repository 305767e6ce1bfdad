"""Test virtual slot sharding, slot map versioning and rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from starsift.llm import lots, queries
from starsift.llm.sharding import SlotMapStore, rebalance, shard_documents, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    create_corpus_df,
    documents,
    generate_prose,
    row,
)
from tests.support import sort_rows, physical_plan, collect_sorted_rows

VARIED_LENGTH_DOCS = documents([generate_prose(n, 5 + n % 60) for n in range(2000)])


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path))


def assert_balanced_and_contiguous(
    rows, num_shards, position_col="position", tolerance=0.03
):
    sizes, positions = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        positions[r.shard].append(r[position_col])
    assert sorted(sizes) == list(range(num_shards))
    assert max(sizes.values()) <= (1 + tolerance) * min(sizes.values())
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_edge_case_rows_are_assigned_exactly_once(spark, maps):
    sharded_df = shard_documents(create_corpus_df(spark, EDGE_CASE_ROWS), maps, 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert collect_sorted_rows(
        sharded_df.select("doc_id", "size", "text_crc32")
    ) == sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert sharded_df.select("shard", "position").distinct().count() == len(
        EDGE_CASE_ROWS
    )


def test_duplicate_texts_are_colocated_unless_they_cause_skew(spark, maps):
    rows = (
        VARIED_LENGTH_DOCS
        + documents(["a few copies"] * 9, 3000)
        + documents([generate_prose(0, 40)] * 1000, 4000)
    )
    sharded_rows = shard_documents(create_corpus_df(spark, rows), maps, 8).collect()
    assert_balanced_and_contiguous(sharded_rows, 8)
    assert len({r.shard for r in sharded_rows if 3000 <= r.doc_id < 4000}) == 1
    assert len(maps.load().scattered) == 1


def test_heavily_duplicated_rows_are_distributed_across_shards(
    spark, maps, monkeypatch
):
    monkeypatch.setattr(lots, "LOT_ROWS", 8)
    rows = VARIED_LENGTH_DOCS + [row(None, generate_prose("crowd", 40))] * 1000
    sharded_rows = shard_documents(create_corpus_df(spark, rows), maps, 8).collect()
    assert len(sharded_rows) == len(rows)
    assert_balanced_and_contiguous(sharded_rows, 8)


def test_every_row_is_written_to_its_assigned_shard(spark, maps, tmp_path_factory):
    docs_df = create_corpus_df(
        spark,
        VARIED_LENGTH_DOCS
        + EDGE_CASE_ROWS
        + [row(7, generate_prose("crowd", 90))] * 600,
    )
    written_df = spark.read.parquet(
        write_shards(docs_df, maps, 4, str(tmp_path_factory.mktemp("out")))
    )
    assert collect_sorted_rows(written_df.select("row.*")) == collect_sorted_rows(
        docs_df
    )
    assert_keeps_columns(written_df.select("row.*"), docs_df)
    sharded_df = shard_documents(docs_df, maps, 4).select(
        "doc_id", "virtual_slot", "shard"
    )
    assert collect_sorted_rows(
        written_df.select("row.doc_id", "virtual_slot", "shard")
    ) == collect_sorted_rows(sharded_df)


def test_empty_input_is_published_without_shard_directories(
    spark, maps, tmp_path_factory
):
    root = tmp_path_factory.mktemp("out")
    assert write_shards(create_corpus_df(spark, []), maps, 4, str(root)) == str(
        root / "v000001"
    )
    assert not list(root.rglob("shard=*"))


def test_adding_shard_bumps_map_version_and_only_moves_rows_to_new_shard(spark, maps):
    docs_df = create_corpus_df(spark, VARIED_LENGTH_DOCS)
    before = {r.doc_id: r for r in shard_documents(docs_df, maps, 8).collect()}
    after = shard_documents(docs_df, maps, 9).collect()
    assert_balanced_and_contiguous(after, 9)
    moved_rows = [r for r in after if r.shard != before[r.doc_id].shard]
    assert {r.shard for r in moved_rows} == {8} and {r.map_version for r in after} == {
        2
    }
    assert all(r.virtual_slot == before[r.doc_id].virtual_slot for r in after)
    routed_df = docs_df.select("doc_id", maps.load(1).shard())
    assert collect_sorted_rows(routed_df) == sorted(
        (r.doc_id, r.shard) for r in before.values()
    )


def test_sharding_is_idempotent_regardless_of_partitioning(spark, maps):
    baseline = collect_sorted_rows(
        shard_documents(create_corpus_df(spark, VARIED_LENGTH_DOCS), maps, 4)
    )
    assert (
        collect_sorted_rows(
            shard_documents(
                create_corpus_df(spark, VARIED_LENGTH_DOCS[::-1]).repartition(3),
                maps,
                4,
            )
        )
        == baseline
    )
    assert maps.latest() == 1


def test_slots_of_removed_shard_move_to_least_loaded_shard():
    assert rebalance([0, 1, 2, 2], [5, 1, 3, 1], 2) == (0, 1, 1, 1)


def test_slots_are_distributed_evenly_for_empty_input(spark, maps):
    assert shard_documents(create_corpus_df(spark, []), maps, 4, slots=64).isEmpty()
    assert Counter(maps.load().owners) == dict.fromkeys(range(4), 16)


def test_sample_corpus_is_sharded_evenly_without_python_udfs(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_balanced_and_contiguous(sharded_df.collect(), 8, "slot", tolerance=0.002)
    assert "Python" not in physical_plan(sharded_df) and "Arrow" not in physical_plan(
        sharded_df
    )
