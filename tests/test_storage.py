"""Tests for snapshot publishing, text files, topics, search indexes and incremental tables."""

import io
import json
import os
import time
import uuid
from base64 import b64decode
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.session import get_checkpoint_root, scratch_folder, settings, task_slots
from starsift.sources import search_index, text_files
from starsift.sources.folders import Folder, SnapshotTable
from starsift.sources.mounted_parts import write_parts
from starsift.sources.running_table import IncrementalTable
from starsift.sources.search_index import BulkIndex, FileIndex, build_index_actions
from starsift.sources.text_files import TextFiles, read_lines, write_lines
from starsift.sources.topics import FileTopic, KafkaTopic, open_topic
from starsift.streaming.runner import start
from tests.support import (
    START,
    create_df,
    sort_rows,
    make_message_rows,
    physical_plan,
    collect_sorted_rows,
    write_table,
)


def test_failed_write_keeps_previous_version_and_leaves_no_partial_output(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('disk on fire'), id)")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert Folder(spark, str(tmp_path)).names() == ["notes.txt", "v000001", "v000002"]


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "a")
    second = scratch_folder(spark, "a")
    assert first != second
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert second.startswith(checkpoint_dir.rstrip("/") + "/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path):
    files = {
        "a b+c%41.txt": [f"line {n}" for n in range(500)],
        "é.txt": ["", " x\r", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == sort_rows(
            (name, n + 1, line)
            for name, lines in files.items()
            for n, line in enumerate(lines)
        )


def test_reads_multiple_small_files_per_task(spark, tmp_path):
    slots = task_slots(spark)
    for n in range(100 * slots):
        (tmp_path / f"{n}.txt").write_text("x\n")
    lines = read_lines(spark, str(tmp_path))
    assert len(lines.inputFiles()) <= slots + 1
    assert collect_sorted_rows(lines) == sort_rows(
        (f"{n}.txt", 1, "x") for n in range(100 * slots)
    )


def test_write_lines_preserves_order_across_part_files(spark, tmp_path):
    names = ["huge.txt"] * 400 + ["_a=b:c%20+*.txt", "007"]
    rows = [(name, -n, f"line {n}") for n, name in enumerate(names)]
    write_lines(
        create_df(spark, "product_lists", rows),
        f"{tmp_path}/out",
        ["line_no"],
        ["file_name"],
    )
    assert len(list((tmp_path / "out" / "file_name=huge.txt").glob("part-*"))) > 4
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/out")) == sort_rows(
        (name, 400 + sort_key if name == "huge.txt" else 1, line)
        for name, sort_key, line in rows
    )


@pytest.mark.parametrize("broadcast_splits", [100, 1])
def test_edge_case_lines_and_file_names_round_trip(
    spark, tmp_path, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(text_files, "_MAX_BROADCAST_SPLITS", broadcast_splits)
    names = ["a.txt", "", "a._COPYING_", "__HIVE_DEFAULT_PARTITION__", "\0", ".."]
    names += ["x" * 300, "/" * 90]
    lines = ["\ufeffmarked"] * 5 + ["two\nlines", "\n", "", "é\r\n"]
    lines += ["\x1bhex::41", "\x1bhex:=41:41"]
    rows = [(name, n, line) for name in names for n, line in enumerate(lines, start=1)]
    write_lines(
        create_df(spark, "product_lists", rows),
        f"{tmp_path}/out",
        ["line_no"],
        ["file_name"],
    )
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/out")) == sort_rows(rows)


def test_write_parts_matches_spark_partition_layout(spark, tmp_path):
    names = [f"a{chr(code)}" for code in range(1, 128)] + ["é", "", None]
    rows = [
        (name, n, line) for name in names for n, line in enumerate(["é", None, "", "z"])
    ]
    lines = create_df(spark, "product_lists", rows).withColumn(
        "day", F.expr("line_no DIV 9 - 7")
    )
    partition_cols = ["day", "file_name"]
    sorted_lines = lines.coalesce(1).sortWithinPartitions(*partition_cols, "line_no")
    sorted_lines.drop("line_no").write.partitionBy(*partition_cols).text(
        f"{tmp_path}/spark"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_parts(sorted_lines, f"{tmp_path}/direct", partition_cols)

    def read_partitions(root):
        return {
            part.parent.relative_to(root): part.read_bytes()
            for part in root.rglob("part-*")
        }

    assert len(read_partitions(tmp_path / "direct")) == len(names) - 1
    assert read_partitions(tmp_path / "direct") == read_partitions(tmp_path / "spark")


def test_write_lines_does_not_overwrite_existing_folder(spark, tmp_path):
    lines = create_df(spark, "product_lists", [("a.txt", 1, "x")])
    write_lines(lines, f"file://{tmp_path}/a b%41/out", ["line_no"], ["file_name"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_lines(lines, f"{tmp_path}/a b%41/out", ["line_no"], ["file_name"])
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/a b%41/out")) == [
        ("a.txt", 1, "x")
    ]


def test_plain_file_lines_are_numbered_without_decoding_or_shuffle(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\x1bhex::41\n")
    lines = read_lines(spark, str(tmp_path))
    assert "hashpartitioning" not in physical_plan(lines)
    assert collect_sorted_rows(lines) == [("a.txt", 1, "\x1bhex::41")]


def test_replace_rejects_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("x")
    with pytest.raises(FileExistsError):
        TextFiles(spark, str(tmp_path)).replace(
            create_df(spark, "product_lists", []), ["line_no"]
        )


def test_topic_replays_in_offset_order(spark, tmp_path):
    write_table(tmp_path, "raw_messages", make_message_rows(["{}"] * 90)[::-1])
    topic = FileTopic(spark, f"{tmp_path}/raw_messages.parquet").in_ordered_batches(
        f"{tmp_path}/t"
    )
    batches = []

    def record_offsets(batch):
        batches.append([row[0] for row in collect_sorted_rows(batch.rows)])

    start(topic.stream(), record_offsets, f"{tmp_path}/checkpoint").awaitTermination()
    assert len(batches) == 3
    assert sum(batches, []) == list(range(0, 270, 3))


def test_file_topic_limits_batch_size_and_reads_old_files_once(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/t", batch_bytes=1)
    rows, batches = make_message_rows("abcd"), []

    def record_batch(batch):
        batches.append(collect_sorted_rows(batch.rows))

    def run_stream():
        start(topic.stream(), record_batch, f"{tmp_path}/checkpoint").awaitTermination()

    for row in rows[:3]:
        topic.publish(create_df(spark, "raw_messages", [row]), row[3])
    run_stream()
    topic.publish(create_df(spark, "raw_messages", rows[3:]), "old")
    for file in (tmp_path / "t/old").iterdir():
        os.utime(file, (0, time.time() - 30 * 86_400))
    run_stream()
    run_stream()
    assert sorted(batches) == [[row] for row in rows]


def test_kafka_records_convert_to_messages_with_unique_offsets(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = create_df(
        spark,
        kafka_schema,
        [(b"p", "é".encode(), 0, 5, START), (None, None, 1, 5, START)],
    )
    topic = KafkaTopic(spark, "unused:9092", "raw", partitions=2)
    messages = topic.from_records(records)
    assert collect_sorted_rows(messages) == [
        (10, "p", START, "é"),
        (11, None, START, None),
    ]
    assert collect_sorted_rows(topic.to_records(messages)) == [(None, None), ("p", "é")]
    with pytest.raises(Exception, match="more than 1 partitions"):
        KafkaTopic(spark, "unused:9092", "raw").from_records(records).collect()


def test_file_index_deduplicates_by_document_id(spark, tmp_path):
    messages = create_df(
        spark, "raw_messages", make_message_rows(['{"_index":"other"}'] * 2)
    )
    index = FileIndex(spark, str(tmp_path), "raw")
    for batch_key in ("first", "second"):
        index.write(build_index_actions(messages, index.name, "input"), batch_key)
    assert [row[:2] for row in collect_sorted_rows(index.read())] == [
        ("raw", "input:0"),
        ("raw", "input:3"),
    ]


def test_bulk_requests_respect_size_limit_and_include_all_documents(spark, tmp_path):
    folder = str(tmp_path)

    def send(body):
        Path(folder, uuid.uuid4().hex).write_bytes(body)
        return {}

    def connect():
        return send

    documents = [{"n": n, "text": "é\n"} for n in range(40)]
    payloads = [json.dumps(document, indent=1) for document in documents]
    messages = create_df(spark, "raw_messages", make_message_rows(payloads))
    BulkIndex("raw", connect, 400).write(
        build_index_actions(messages.coalesce(2), "raw", "input"), "key"
    )

    bodies = [Path(folder, name).read_bytes() for name in os.listdir(folder)]
    assert 2 < len(bodies) < len(documents) and max(map(len, bodies)) <= 400
    lines = [json.loads(line) for body in bodies for line in body.splitlines()]
    assert sorted(zip(lines[::2], lines[1::2]), key=lambda pair: pair[1]["n"]) == [
        ({"index": {"_index": "raw", "_id": f"input:{3 * n}"}}, document)
        for n, document in enumerate(documents)
    ]


def test_bulk_api_returns_permanent_errors_and_raises_on_transient_errors(monkeypatch):
    requests = []
    permanent_error = {"index": {"_id": "raw:7", "status": 400, "error": "bad mapping"}}
    transient_error = {"index": {"_id": "raw:8", "status": 429, "error": "queue full"}}
    responses = [
        {"errors": False},
        {"errors": True, "items": [{"index": {}}, permanent_error]},
        {"errors": True, "items": [permanent_error, transient_error]},
    ]

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(json.dumps(responses.pop(0)))

    monkeypatch.setattr(search_index, "urlopen", fake_urlopen)
    # These are dummy credentials for the test.
    send = search_index.http_index(
        "https://me:p%40ss@search.example:9200/", "raw"
    ).connect()
    assert send(b"first") == {}
    assert send(b"second") == {"raw:7": "refused by raw: bad mapping"}
    with pytest.raises(OSError, match="raw:8: queue full"):
        send(b"third")
    assert requests[0].full_url == "https://search.example:9200/_bulk"
    assert b64decode(requests[0].headers["Authorization"].split()[1]) == b"me:p@ss"


def test_open_topic_selects_backend_from_uri(spark):
    assert open_topic(spark, "hdfs://name/raw") == FileTopic(spark, "hdfs://name/raw")
    assert open_topic(
        spark, "kafka://a:1,b:2/raw?partitions=4&maxOffsetsPerTrigger=9"
    ) == (KafkaTopic(spark, "a:1,b:2", "raw", 4, {"maxOffsetsPerTrigger": "9"}))


def test_incremental_table_compacts_batches_and_ignores_replays(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("v").alias("v"))

    table = IncrementalTable(
        spark, str(tmp_path), "k int, v bigint", sum_by_key, fan_in=2
    )
    assert table.read().isEmpty()
    for batch_id in range(7):
        for _ in range(2):
            table.add(
                create_df(spark, "k int, v bigint", [(0, 10**batch_id)]), batch_id
            )
        assert collect_sorted_rows(table.read()) == [(0, int("1" * (batch_id + 1)))]
    batch_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert batch_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}
