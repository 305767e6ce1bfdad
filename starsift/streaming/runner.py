"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure it is replayed with the same ``id`` and ``key``.

    ``key`` is unique across queries, so sinks use it as an idempotency key.
    """

    rows: DataFrame
    id: int
    key: str


def start(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, triggered every ``interval`` (default: availableNow)."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "streams need PySpark's pinned threads; unset PYSPARK_PIN_THREAD"
            )
        # Batches are cached only briefly, so skip compression. Affects only the query's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
