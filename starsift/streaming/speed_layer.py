"""Speed layer: fan out raw messages to a monitor, the data lake and the processed topic.

All queries are stateless, and only the lake write shuffles (by day). Each sink has its own query
and checkpoint, so it can lag, fail and recover independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.operators import reviews
from starsift.sources.lake import Lake
from starsift.sources.topics import Topic
from starsift.streaming.runner import start

Monitor = Callable[[DataFrame], None]


def show_rows(rows: DataFrame) -> None:
    """Print a batch's first rows without collecting the whole batch, unlike Spark's console sink."""
    rows.show(5)


def start_monitor(
    source: Topic,
    checkpoint: str,
    interval: str | None = None,
    monitor: Monitor = show_rows,
) -> StreamingQuery:
    """Pass parsed messages to ``monitor`` before any cleaning."""
    parsed_df = reviews.flatten_reviews(reviews.parse_reviews(source.stream()))
    return start(parsed_df, lambda batch: monitor(batch.rows), checkpoint, interval)


def start_archive(
    source: Topic, lake: Lake, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned reviews of any length to the lake, partitioned by arrival day."""
    cleaned_df = reviews.flatten_reviews(reviews.clean_messages(source.stream()))
    return start(
        cleaned_df,
        lambda batch: lake.append_once(batch.rows, batch.key),
        checkpoint,
        interval,
    )


def start_publisher(
    source: Topic, processed_topic: Topic, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish cleaned reviews that meet the minimum token count."""
    tokenized_df = reviews.filter_by_min_tokens(
        reviews.tokenize(reviews.clean_messages(source.stream()))
    )
    encoded_df = reviews.encode_processed(tokenized_df)
    return start(
        encoded_df,
        lambda batch: processed_topic.publish(batch.rows, batch.key),
        checkpoint,
        interval,
    )


def start_review_streams(
    source: Topic,
    lake: Lake,
    processed_topic: Topic,
    checkpoint_root: str,
    interval: str | None = None,
    monitor: Monitor | None = show_rows,
) -> list[StreamingQuery]:
    """Start one query per sink. Pass ``monitor=None`` to disable the monitor."""
    queries = [
        start_archive(source, lake, f"{checkpoint_root}/archive", interval),
        start_publisher(
            source, processed_topic, f"{checkpoint_root}/publisher", interval
        ),
    ]
    if monitor:
        queries.append(
            start_monitor(source, f"{checkpoint_root}/monitor", interval, monitor)
        )
    return queries
