"""A count-based tumbling window over the movie review stream.

Keyed state would route the entire stream through the single task that holds the counter. Instead,
each batch is unioned with the buffered messages and numbered in parallel. The only state is the
last, unreleased chunk, which is persisted with the batch output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.admission import with_reject_reason
from starsift.operators.pairs import CHUNK_SIZE, assign_chunks, parse_pairs
from starsift.session import cached
from starsift.sources.folders import Folder, read_parquet
from starsift.sources.topics import Quarantine, Topic
from starsift.streaming.runner import MicroBatch, start

CHUNKED_MESSAGE = (
    "msg_offset bigint, arrived_at timestamp, anchor string, positive string, is_pair boolean, "
    "review_vec array<float>, movie_vec array<float>, chunk_id bigint, position int, "
    "released boolean"
)


class Chunker:
    """Groups a topic's JSON objects into chunks of ``size`` and stores them under ``root``."""

    def __init__(self, spark: SparkSession, root: str, size: int = CHUNK_SIZE):
        self._spark = spark
        self._size = size
        self._checkpoint = f"{root}/checkpoint"
        self._batches = Folder(spark, f"{root}/batches")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def start(
        self,
        source: Topic,
        interval: str | None = None,
        on_release: Callable[[MicroBatch], None] | None = None,
    ) -> StreamingQuery:
        """Start the query. ``on_release`` receives the messages in each batch's released chunks."""

        def process_batch(batch: MicroBatch) -> None:
            with cached(batch.rows) as parsed_df:
                rejected_df = with_reject_reason(parsed_df.filter("NOT is_object"))
                self.quarantine.add(rejected_df, F.col("reason"), batch.key)
                valid_df = parsed_df.filter("is_object")
                self._batches.publish(
                    str(batch.id),
                    lambda staging_path: self._cut(valid_df, batch.id).write.parquet(
                        staging_path
                    ),
                )
            if on_release:
                on_release(
                    MicroBatch(
                        self._stored(batch.id).filter("released"), batch.id, batch.key
                    )
                )

        # After parsing, only quarantined rows need the payload. Null the rest to avoid caching them.
        rejected_payload = F.expr("IF(is_object, NULL, payload)")
        messages = parse_pairs(source.stream()).withColumn("payload", rejected_payload)
        return start(messages, process_batch, self._checkpoint, interval)

    def released(self) -> DataFrame:
        """Return the parsed messages of all released chunks, with ``chunk_id`` and ``position``."""
        chunked_df = read_parquet(self._spark, CHUNKED_MESSAGE, self._batches.path)
        return chunked_df.filter("released").drop("released")

    def _stored(self, batch_id: int) -> DataFrame:
        return read_parquet(
            self._spark, CHUNKED_MESSAGE, f"{self._batches.path}/{batch_id}"
        )

    def _cut(self, messages: DataFrame, batch_id: int) -> DataFrame:
        buffered_df = self._stored(batch_id - 1).filter("NOT released")
        open_chunk = buffered_df.select("chunk_id").first()
        buffered_df = buffered_df.drop("chunk_id", "position", "released")
        pending_df = messages.unionByName(buffered_df, allowMissingColumns=True).select(
            *buffered_df.columns
        )
        chunk_id = F.col("chunk_id") + (open_chunk.chunk_id if open_chunk else 0)
        return assign_chunks(pending_df, size=self._size).withColumn(
            "chunk_id", chunk_id
        )
