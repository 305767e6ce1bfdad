"""Tests that splitting an ordered topic into small files preserves its micro-batches."""

import pyarrow.parquet as pq
import pytest

from starsift.schemas import TABLES
from starsift.session import cached
from starsift.sources import topics
from starsift.streaming.chunker import Chunker
from starsift.streaming.runner import start
from tests.support import (
    get_data_file_mtimes,
    create_df,
    make_message_rows,
    collect_sorted_rows,
)


def collect_batches(messages_df, base_dir, batch_bytes):
    batches = []

    def record_batch(batch):
        batches.append([row[0] for row in collect_sorted_rows(batch.rows)])

    topic = topics.write_ordered_topic(messages_df, f"{base_dir}/topic", batch_bytes)
    start(topic.stream(), record_batch, f"{base_dir}/checkpoint").awaitTermination()
    return batches


@pytest.mark.parametrize(("huge", "most_rows"), [([], 10), (["x" * 999], 30)])
def test_batch_write_is_split_across_tasks(
    spark, tmp_path, monkeypatch, huge, most_rows
):
    payloads = ["0123456789"] * 45 + huge + ["0123456789"] * 20
    messages_df = create_df(
        spark, "raw_messages", make_message_rows(payloads, first_offset=-50)[::-1]
    )
    expected_batches = collect_batches(messages_df, tmp_path / "whole", 300)
    monkeypatch.setattr(topics, "_FILE_BYTES", 100)
    assert collect_batches(messages_df, tmp_path / "split", 300) == expected_batches
    files = get_data_file_mtimes(tmp_path / "split" / "topic")
    assert max(pq.read_metadata(file).num_rows for file in files) == most_rows
    assert len({file.name.split("-")[1] for file in files}) == len(files)


def test_chunks_span_file_boundaries_within_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topics, "_FILE_BYTES", 20)
    messages_df = create_df(spark, "raw_messages", make_message_rows(["{}"] * 60))
    topic = topics.FileTopic(spark, f"{tmp_path}/log", TABLES["pair_messages"])
    topic.publish(messages_df, "all")
    chunker = Chunker(spark, f"{tmp_path}/chunks", size=25)
    chunker.start(topic.in_ordered_batches(f"{tmp_path}/topic")).awaitTermination()
    released_df = chunker.released().select("msg_offset", "chunk_id")
    assert collect_sorted_rows(released_df) == [(3 * n, n // 25) for n in range(50)]
    assert len(get_data_file_mtimes(tmp_path / "topic")) == 9


def test_chunker_caches_payloads_only_for_rejected_messages(
    spark, tmp_path, monkeypatch
):
    cached_rows = []

    def record_and_cache(df):
        cached_rows.extend(collect_sorted_rows(df.select("msg_offset", "payload")))
        return cached(df)

    monkeypatch.setattr("starsift.streaming.chunker.cached", record_and_cache)
    # All payloads are synthetic, including the malformed one.
    payloads = ['{"review": "fine", "movie": "Up"}', "{broken", "{}"]
    topic = topics.FileTopic(spark, f"{tmp_path}/log", TABLES["pair_messages"])
    topic.publish(create_df(spark, "raw_messages", make_message_rows(payloads)), "all")
    chunker = Chunker(spark, f"{tmp_path}/chunks", size=1)
    chunker.start(topic).awaitTermination()
    assert cached_rows == [(0, None), (3, "{broken"), (6, None)]
    assert collect_sorted_rows(chunker.released().select("anchor", "positive")) == [
        ("fine", "Up")
    ]
    assert collect_sorted_rows(chunker.quarantine.read().select("payload")) == [
        ("{broken",)
    ]
