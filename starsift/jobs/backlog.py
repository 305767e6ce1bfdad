"""Process a topic's backlog after an outage, in size-limited batches.

A stream over a file-backed topic reads whole files in modification time order. This job first
splits pending messages by payload size, so batches follow offset order and respect the size limit
regardless of how the topic is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.admission import flag_objects
from starsift.session import cached, scratch_folder
from starsift.sources.folders import Folder, read_parquet
from starsift.sources.search_index import FileIndex, SearchIndex
from starsift.sources.topics import (
    FileTopic,
    Quarantine,
    Topic,
    write_ordered_topic,
    payload_bytes,
)
from starsift.streaming.indexer import RetryPolicy, deliver_batch
from starsift.streaming.runner import MicroBatch, start

BACKLOG_BATCH_BYTES = 256 << 20

_RECEIPT_SCHEMA = "msg_offset bigint, batch_no bigint, payload_bytes bigint"


class BacklogProcessor:
    """Indexes and forwards a topic's pending messages, tracking progress under ``root``.

    Receipts act as a write-ahead log: they are written before a batch is delivered and committed
    afterwards. A restart replays the exact uncommitted batch, then rebatches the remaining
    messages, so the size limit may change between runs. The index and the committed topic default
    to folders under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index: SearchIndex | None = None,
        committed_topic: Topic | None = None,
        retries: RetryPolicy = RetryPolicy(),
    ):
        self.index = index or FileIndex(spark, f"{root}/indexes", "raw")
        self.committed = committed_topic or FileTopic(spark, f"{root}/committed")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self._spark = spark
        self._retries = retries
        self._begun = Folder(spark, f"{root}/progress/begun")
        self._done = Folder(spark, f"{root}/progress/done")

    def drain(self, source: Topic, batch_bytes: int = BACKLOG_BATCH_BYTES) -> None:
        """Process all uncommitted messages, up to ``batch_bytes`` of payload per batch."""
        self._done.create()
        for batch_name in self._begun.names():
            uncommitted_df = read_parquet(
                self._spark, _RECEIPT_SCHEMA, (self._begun / batch_name).path
            )
            self._deliver(
                source.read().join(uncommitted_df, "msg_offset", "left_semi"),
                int(batch_name),
                source,
            )

        first_batch_no = len(self._done.names())
        committed_df = read_parquet(self._spark, _RECEIPT_SCHEMA, self._done.path)
        scratch_dir = scratch_folder(self._spark, "backlog")
        pending_df = source.read().join(committed_df, "msg_offset", "left_anti")
        stream = write_ordered_topic(
            pending_df, f"{scratch_dir}/waiting", batch_bytes
        ).stream()

        def process_batch(batch: MicroBatch) -> None:
            self._deliver(batch.rows, first_batch_no + batch.id, source)

        start(stream, process_batch, f"{scratch_dir}/checkpoint").awaitTermination()

    def receipts(self) -> DataFrame:
        """Return ``batch_no``, ``payload_bytes`` and ``outcome`` for each processed message."""
        rejected_df = self.quarantine.read().selectExpr(
            "msg_offset", "'rejected' AS outcome"
        )
        committed_df = read_parquet(self._spark, _RECEIPT_SCHEMA, self._done.path)
        return committed_df.join(rejected_df, "msg_offset", "left").fillna(
            {"outcome": "forwarded"}
        )

    def _deliver(self, messages: DataFrame, batch_no: int, source: Topic) -> None:
        batch_name = f"{batch_no:010d}"
        with cached(flag_objects(messages)) as flagged_df:
            receipt_cols = {
                "batch_no": F.lit(batch_no).cast("long"),
                "payload_bytes": payload_bytes(),
            }
            receipts = flagged_df.withColumns(receipt_cols).select(
                "msg_offset", *receipt_cols
            )
            self._begun.publish(batch_name, receipts.write.parquet)
            # Key the batch by topic and offset range, as other jobs may write to the same sinks.
            min_offset, max_offset = flagged_df.agg(
                F.min("msg_offset"), F.max("msg_offset")
            ).first()
            sinks = self.index, self.committed, self.quarantine
            batch_key = f"backlog-{source.name}-{min_offset}-{max_offset}"
            deliver_batch(flagged_df, batch_key, source.name, *sinks, self._retries)
        (self._begun / batch_name).move_to(self._done / batch_name)
