"""Queries that run a streaming job to completion over a stored table and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.backlog import BACKLOG_BATCH_BYTES, BacklogProcessor
from starsift.jobs.ingest import IngestPipeline
from starsift.operators.numbering import with_position
from starsift.operators.reviews import decode_processed
from starsift.session import scratch_folder, shuffle_width
from starsift.sources.lake import Lake
from starsift.sources.search_index import FileIndex, indexed_offset
from starsift.sources.tables import read_table, open_table_as_topic
from starsift.sources.text_files import write_lines
from starsift.sources.topics import FileTopic, Quarantine, payload_bytes
from starsift.streaming import speed_layer, views
from starsift.streaming.indexer import index_then_forward
from starsift.streaming.replays import drop_replays
from starsift.streaming.runner import await_all


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines files through the gateway; return each line's status and topic payload."""
    lines = read_table(spark, data_dir, "ingest_lines").drop("landed_at")
    root = scratch_folder(spark, "ingest")
    write_lines(lines, f"{root}/landing", ["line_id"], by=["file_name"])
    pipeline = IngestPipeline(spark, root)
    pipeline.run(f"{root}/landing", stages=["gateway"])

    line_ids = with_position(lines.drop("line"), "line_id", by=["file_name"], start=1)
    return (
        pipeline.gateway.receipts()
        .join(
            line_ids.withColumnRenamed("position", "line_no"), ["file_name", "line_no"]
        )
        .join(pipeline.topics["raw"].read(), "msg_offset", "left")
        .select("line_id", "file_name", "status", "msg", "payload")
    )


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from files to the lake and indexes, and reconcile line counts."""
    lines = read_table(spark, data_dir, "ingest_lines")
    root = scratch_folder(spark, "ingest")
    landed = lines.withColumn("landed_at", F.unix_micros("landed_at"))
    write_lines(landed, f"{root}/landing", ["line_id"], by=["landed_at", "file_name"])
    pipeline = IngestPipeline(spark, root)
    pipeline.run(f"{root}/landing")
    return pipeline.account()


def index_raw_and_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and forward the raw topic, and return the outcome of each message."""
    root = scratch_folder(spark, "raw-index")
    forwarded, rejected = _index(
        open_table_as_topic(spark, data_dir, "raw_messages"), "raw", root
    )
    return forwarded.selectExpr(
        "msg_offset",
        "'forwarded' AS outcome",
        "_index AS index_name",
        "_id AS doc_id",
        "payload AS forwarded_payload",
    ).unionByName(rejected.selectExpr("msg_offset", "'rejected' AS outcome"), True)


def drain_topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw topic in batches capped at 20% of its bytes; return each message's batch."""
    source = open_table_as_topic(spark, data_dir, "raw_messages")
    total_bytes = source.read().agg(F.sum(payload_bytes())).first()[0] or 1
    processor = BacklogProcessor(spark, scratch_folder(spark, "raw-index"))
    processor.drain(source, min(-(-total_bytes // 5), BACKLOG_BATCH_BYTES))
    return processor.receipts()


def speed_layer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer and return the archived reviews, with tokens for the published ones."""
    root = scratch_folder(spark, "speed-layer")
    lake = Lake(spark, f"{root}/lake")
    processed_topic = FileTopic(spark, f"{root}/processed")
    source = open_table_as_topic(spark, data_dir, "raw_messages")
    await_all(
        speed_layer.start_review_streams(
            source, lake, processed_topic, f"{root}/checkpoints"
        )
    )

    archived = lake.read().selectExpr(
        "review_id AS msg_offset",
        "arrival_day",
        "arrived_at",
        "review_created_date",
        "rating",
        "content",
    )
    published = decode_processed(processed_topic.read()).select(
        "msg_offset", "words_token"
    )
    return archived.join(published, "msg_offset", "left")


def index_processed_and_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tokenized reviews, index and forward them, and read the committed topic."""
    root = scratch_folder(spark, "processed-index")
    source = open_table_as_topic(spark, data_dir, "raw_messages")
    processed_topic = FileTopic(spark, f"{root}/processed")
    speed_layer.start_publisher(
        source, processed_topic, f"{root}/publisher"
    ).awaitTermination()
    forwarded, _ = _index(processed_topic, "processed", root)
    return decode_processed(forwarded).selectExpr(
        "msg_offset",
        "_index AS index_name",
        "words_token",
        "content",
        "time AS message_day",
        "timestamp AS message_time",
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by payload, regardless of how late duplicates arrive."""
    root = scratch_folder(spark, "replays")
    sink = FileTopic(spark, f"{root}/distinct")
    source = open_table_as_topic(spark, data_dir, "raw_messages").in_batches(
        f"{root}/topic"
    )
    partitions = shuffle_width(source.read())
    drop_replays(
        source, sink, f"{root}/checkpoint", state_partitions=partitions
    ).awaitTermination()
    return sink.read().select("payload", "msg_offset")


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review, accounting for edits and redeliveries."""
    return _run_view(spark, data_dir, views.LatestReviews)


def stream_daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of negative and positive reviews per arrival day."""
    return _run_view(spark, data_dir, views.DailyClassCounts)


def stream_negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 24-hour sliding windows in which a product's reviews were mostly negative."""
    return _run_view(spark, data_dir, views.NegativeBursts)


def stream_running_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update document frequencies and IDF weights incrementally, without rescanning old reviews."""
    return _run_view(spark, data_dir, views.RunningIdf)


def _run_view(
    spark: SparkSession, data_dir: str, kind: type[views.MaterializedView]
) -> DataFrame:
    root = scratch_folder(spark, "view")
    view = kind(spark, root)
    source = open_table_as_topic(spark, data_dir, "raw_messages").in_batches(
        f"{root}/topic"
    )
    view.start(source).awaitTermination()
    return view.read()


def _index(source: FileTopic, name: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Index and forward a topic; return forwarded rows with index metadata, and rejected rows."""
    spark = source.spark
    index = FileIndex(spark, f"{root}/indexes", name)
    committed = FileTopic(spark, f"{root}/committed")
    quarantine = Quarantine(spark, f"{root}/quarantine")
    index_then_forward(
        source, index, committed, quarantine, f"{root}/indexer"
    ).awaitTermination()
    documents = index.read().select(indexed_offset(), "_index", "_id")
    return committed.read().join(documents, "msg_offset", "left"), quarantine.read()
