"""Index messages before forwarding them, so everything on a committed topic is searchable."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.admission import flag_objects, with_reject_reason
from starsift.session import cached, run_concurrently
from starsift.sources.search_index import (
    SearchIndex,
    build_index_actions,
    indexed_offset,
)
from starsift.sources.topics import Quarantine, Topic
from starsift.streaming.runner import MicroBatch, start

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Fixed-delay retries for writes. An error on the final attempt fails the stream."""

    attempts: int = 3
    pause_seconds: float = 5.0

    def run(self, action: Callable[[], Result]) -> Result:
        for attempt in range(1, self.attempts):
            try:
                return action()
            except Exception:
                log.warning(
                    "attempt %d of %d failed", attempt, self.attempts, exc_info=True
                )
                time.sleep(self.pause_seconds)
        return action()


def index_then_forward(
    source: Topic,
    index: SearchIndex,
    committed_topic: Topic,
    quarantine: Quarantine,
    checkpoint: str,
    interval: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Index each JSON object in ``source`` and forward it unchanged. Quarantine other messages."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as messages:
            deliver_batch(
                messages,
                batch.key,
                source.name,
                index,
                committed_topic,
                quarantine,
                retries,
            )

    return start(flag_objects(source.stream()), process_batch, checkpoint, interval)


def deliver_batch(
    messages: DataFrame,
    batch_key: str,
    topic_name: str,
    index: SearchIndex,
    committed_topic: Topic,
    quarantine: Quarantine,
    retries: RetryPolicy,
) -> None:
    """Idempotently index and forward a batch of messages that has an ``is_object`` column.

    Documents permanently rejected by the index are also quarantined; the rest are forwarded.
    """
    rejected_df = with_reject_reason(messages.filter("NOT is_object"))
    documents = messages.filter("is_object").drop("is_object")
    actions = build_index_actions(documents, index.name, topic_name)
    index_failures = retries.run(lambda: index.write(actions, batch_key))
    if index_failures is not None:
        index_failures = index_failures.select(indexed_offset(), "reason")
        rejected_df = rejected_df.drop("is_object").unionByName(
            documents.join(index_failures, "msg_offset")
        )
        documents = documents.join(index_failures, "msg_offset", "left_anti")
    run_concurrently(
        messages.sparkSession,
        lambda: quarantine.add(rejected_df, F.col("reason"), batch_key),
        lambda: committed_topic.publish(documents, batch_key),
    )
