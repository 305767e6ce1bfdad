"""Kafka-backed and file-backed message topics that expose the same schema."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starsift.operators.numbering import with_running_total
from starsift.schemas import MESSAGE, REJECTED_MESSAGE
from starsift.session import shuffle_width
from starsift.sources.folders import Folder, for_each_concurrently, read_parquet

# Approximate upper bound on input size per micro-batch, regardless of the backlog.
BATCH_BYTES = 8 << 30

# Copied files keep their original modification times and must not be skipped as too old.
UNLIMITED_FILE_AGE = "365000d"

REPLAY_BATCHES = 3

_SEGMENT_BYTES = 256 << 20
_FILE_BYTES = 16 << 20

# Assumed message size, used to convert a byte limit to Kafka's count-based batch limit.
_KAFKA_MESSAGE_BYTES = 1 << 10


class Topic(Protocol):
    """A log of messages with ``msg_offset``, ``product_key``, ``arrived_at`` and ``payload``."""

    name: str

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads from the start of the log."""

    def read(self) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""

    def publish(self, messages: DataFrame, batch_key: str) -> bool:
        """Append a batch. Return False if it was skipped as a duplicate of ``batch_key``."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files, with atomic and idempotent batch writes.

    Each micro-batch reads whole files up to ``batch_bytes``, or ``files_per_batch`` files if set.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE
    batch_bytes: int = BATCH_BYTES
    files_per_batch: int | None = None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")

    def stream(self) -> DataFrame:
        folder = Folder(self.spark, self.path)
        folder.create()
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        # The file stream source only accepts directories and globs, so pass a single file as a glob.
        return reader.parquet(
            f"{folder.path}{{,}}" if folder.is_file() else folder.path
        )

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.schema, self.path)

    def publish(self, messages: DataFrame, batch_key: str) -> bool:
        return Folder(self.spark, self.path).publish(batch_key, messages.write.parquet)

    def in_batches(
        self, scratch_path: str, num_batches: int = REPLAY_BATCHES
    ) -> FileTopic:
        """Return a topic that replays this log, unordered, in about ``num_batches`` micro-batches.

        The log is read in place, and only copied to ``scratch_path`` if it has too few files.
        """
        topic = self
        if len(self.read().inputFiles()) < num_batches:
            topic = replace(self, path=scratch_path)
            topic.publish(self.read().repartition(num_batches, "msg_offset"), "replay")
        target_bytes = math.ceil(
            Folder(self.spark, topic.path).size() / (num_batches - 0.5)
        )
        return replace(topic, batch_bytes=max(1, min(self.batch_bytes, target_bytes)))

    def in_ordered_batches(
        self, path: str, num_batches: int = REPLAY_BATCHES
    ) -> FileTopic:
        """Copy this log to a topic that replays it by offset in about ``num_batches`` micro-batches.

        More batches are used if needed to stay within ``batch_bytes``.
        """
        total_bytes, max_message_bytes = (
            self.read().agg(F.sum(payload_bytes()), F.max(payload_bytes())).first()
        )
        target_bytes = math.ceil((total_bytes or 1) / num_batches) + (
            max_message_bytes or 0
        )
        return write_ordered_topic(
            self.read(), path, min(self.batch_bytes, target_bytes)
        )


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 if the payload is null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")


def write_ordered_topic(messages: DataFrame, path: str, batch_bytes: int) -> FileTopic:
    """Write a topic that streams in offset order, with up to ``batch_bytes`` of payload per batch.

    Batch boundaries are deterministic for the given messages. A batch is one segment, or several if
    the limit exceeds 256 MiB. Only a single-message segment can exceed its share of the limit.
    Segments are split into files of about 16 MiB of payload, each written by a separate task.
    """
    if batch_bytes < 1:
        raise ValueError("batch_bytes must be positive")
    spark = messages.sparkSession
    segments_per_batch = math.ceil(batch_bytes / _SEGMENT_BYTES)
    start_offsets, files_per_segment = _compute_file_start_offsets(
        messages, batch_bytes // segments_per_batch
    )
    files_per_batch = segments_per_batch * files_per_segment

    def write_segments(staging_path: str) -> None:
        numbered_df = messages.withColumn("file", _file_number(start_offsets))
        partitioned_df = numbered_df.repartitionById(len(start_offsets), "file")
        padded_df = partitioned_df.withColumn(
            "file", F.lpad(F.col("file").cast("string"), 10, "0")
        )
        writer = padded_df.sortWithinPartitions("file", "msg_offset").write
        writer.option("maxRecordsPerFile", 0).partitionBy("file").parquet(staging_path)
        # File streams read the oldest files first, so modification times must follow offset order.
        folders = Folder(spark, staging_path).children()
        folder_mtimes = enumerate(folders, start=int(time.time()) - len(folders))
        for_each_concurrently(
            lambda mtime, folder: folder.children()[0].set_modified(1000 * mtime),
            folder_mtimes,
        )

    Folder(spark, path).publish("segments", write_segments)
    return FileTopic(
        spark,
        path,
        messages.schema.toNullable().toDDL(),
        files_per_batch=files_per_batch,
    )


def _compute_file_start_offsets(
    messages: DataFrame, max_bytes: int
) -> tuple[list[int], int]:
    """Return each file's start offset and the file count per segment of at most ``max_bytes``.

    The stream batches by file count, so all segments but the last need the same number of files.
    Falls back to one file per segment if very large messages make that impossible.
    """
    files_per_segment = math.ceil(max_bytes / _FILE_BYTES)
    assignments = _assign_segments_and_files(
        messages, max_bytes, files_per_segment
    ).fillna({"msg_offset": 0})
    file_offsets = assignments.groupBy("segment", "file").agg(
        F.min("msg_offset").alias("first")
    )
    offsets_by_segment = file_offsets.groupBy("segment").agg(
        F.sort_array(F.collect_list("first"))
    )
    segments = [offsets for _, offsets in sorted(offsets_by_segment.collect())] or [[0]]
    if any(len(offsets) < files_per_segment for offsets in segments[:-1]):
        files_per_segment = 1
    return [
        offset for offsets in segments for offset in offsets[:files_per_segment]
    ], files_per_segment


def _file_number(start_offsets: Sequence[int]) -> Column:
    """Binary search sorted ``start_offsets`` for the index of the last value <= ``msg_offset``."""
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in start_offsets)})"
    steps_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(start_offsets).bit_length()))
    )
    condition = f"get({offsets_sql}, low + step) <= coalesce(msg_offset, 0)"
    return F.expr(
        f"aggregate(array({steps_sql}), 0, (low, step) -> IF({condition}, low + step, low))"
    )


def _assign_segments_and_files(
    messages: DataFrame, max_bytes: int, files_per_segment: int
) -> DataFrame:
    """Assign each ``msg_offset`` a ``segment`` of at most ``max_bytes`` and a ``file`` within it.

    A message larger than a quarter of the limit gets its own segment. The remaining messages
    between them are bucketed by cumulative size, with headroom for a message that crosses a
    bucket boundary.
    """
    sizes_df = messages.select("msg_offset", payload_bytes().alias("size"))
    sizes_df = sizes_df.withColumn("large", F.expr(f"int(size > {max_bytes // 4})"))
    has_large, headroom_bytes = sizes_df.selectExpr(
        "max(large)", "max(size * (1 - large))"
    ).first()
    if has_large:
        large_counts_df = with_running_total(sizes_df, "large", "msg_offset")
        sizes_df = large_counts_df.withColumn("run", F.expr("2 * before + large")).drop(
            "before", "total"
        )
    group_cols = ["run"] if has_large else []
    bucket_bytes = max_bytes - (headroom_bytes or 0) + 1
    return with_running_total(sizes_df, "size", "msg_offset", group_cols).select(
        "msg_offset",
        F.struct(*group_cols, F.expr(f"before DIV {bucket_bytes} AS step")).alias(
            "segment"
        ),
        F.expr(
            f"before % {bucket_bytes} * {files_per_segment} DIV {bucket_bytes} AS file"
        ),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    ``partitions`` must be at least the topic's partition count and must never change: it is used to
    interleave per-partition offsets into a unique ``msg_offset``. ``options`` are passed to the
    connector, e.g. security settings or a ``maxOffsetsPerTrigger`` that overrides ``batch_bytes``.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = BATCH_BYTES

    def stream(self) -> DataFrame:
        max_offsets = max(1, self.batch_bytes // _KAFKA_MESSAGE_BYTES)
        return self._subscribe(
            self.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def read(self) -> DataFrame:
        return self._subscribe(self.spark.read)

    def publish(self, messages: DataFrame, batch_key: str) -> bool:
        options = {"topic": self.name, "kafka.acks": "all", **self._connection()}
        self.to_records(messages).write.format("kafka").options(**options).save()
        return True

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        partition_error = F.raise_error(
            f"topic {self.name} has more than {self.partitions} partitions"
        )
        partition = F.when(F.col("partition") < self.partitions, F.col("partition"))
        return records.select(
            (
                F.col("offset") * self.partitions + partition.otherwise(partition_error)
            ).alias("msg_offset"),
            F.col("key").cast("string").alias("product_key"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records. The broker assigns new offsets and timestamps."""
        return messages.selectExpr("product_key AS key", "payload AS value")

    def _subscribe(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return self.from_records(reader.format("kafka").options(**options).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(
    spark: SparkSession,
    location: str,
    schema: str = MESSAGE,
    batch_bytes: int = BATCH_BYTES,
) -> Topic:
    """Open a topic from a path or ``kafka://<servers>/<name>?partitions=<n>&<option>=<value>``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FileTopic(spark, location, schema, batch_bytes)
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions", 1))
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), partitions, options, batch_bytes
    )


class Quarantine:
    """A dead-letter store for a stream's rejected messages and their rejection reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = FileTopic(spark, path, REJECTED_MESSAGE)

    def add(self, messages: DataFrame, reason: Column | str, batch_key: str) -> None:
        rejected_df = messages.select(
            "msg_offset", "arrived_at", "payload", F.lit(reason).alias("reason")
        )
        self._log.publish(rejected_df, batch_key)

    def read(self) -> DataFrame:
        return self._log.read()
