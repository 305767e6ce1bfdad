"""Deduplicate messages replayed by at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.text import digest
from starsift.operators.admission import flag_objects
from starsift.session import settings
from starsift.sources.topics import Topic
from starsift.streaming.runner import MicroBatch, start

# State never expires, so it needs a disk-backed store and changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return one message per distinct JSON object payload, deduplicating without a watermark.

    The state store holds one digest per payload. Spark's streaming deduplication has no map-side
    step, so duplicates are first dropped within each Arrow batch. Otherwise, a heavily repeated
    payload would become a hot key and overload a single task.
    """
    keyed_df = flag_objects(messages).filter("is_object").drop("is_object")
    keyed_df = keyed_df.withColumn("digest", digest("payload"))
    return (
        keyed_df.mapInArrow(_deduplicate_within_batches, keyed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def drop_replays(
    source: Topic,
    output: Topic,
    checkpoint: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate ``source`` by payload and publish the result to ``output``.

    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not output.publish(batch.rows, batch.key):
            # State is only updated when a batch is evaluated, so force it even if already published.
            batch.rows.write.format("noop").mode("append").save()

    deduplicated_df = deduplicate_payloads(source.stream())
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with settings(deduplicated_df.sparkSession, _ROCKSDB_STATE_CONF | shuffle_conf):
        return start(deduplicated_df, process_batch, checkpoint, interval)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = batch["digest"]
        yield batch.take(pc.index_in(pc.unique(digests), digests))
