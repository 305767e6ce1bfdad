"""Materialized views updated incrementally from the raw topic.

The views have no watermark, so late data is never dropped. To avoid unbounded executor state, each
batch is aggregated independently and merged into an ``IncrementalTable``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators import features
from starsift.operators.reviews import clean_messages, is_negative, parse_payloads
from starsift.session import cached
from starsift.sources.running_table import IncrementalTable
from starsift.sources.topics import Quarantine, Topic
from starsift.streaming.runner import MicroBatch, start


class MaterializedView(ABC):
    """A persisted aggregate of messages. Subclasses define the row mapping and the merge logic."""

    schema: str

    # Small views (a row per day or bucket) are fully rewritten; larger ones compact incrementally.
    fan_in = 1

    def __init__(self, spark: SparkSession, root: str):
        self._table = IncrementalTable(
            spark, f"{root}/table", self.schema, self._merge, self.fan_in
        )

    def start(self, source: Topic, interval: str | None = None) -> StreamingQuery:
        return start(
            self._rows(source.stream()), self._add, self._table.checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add(self, batch: MicroBatch) -> None:
        self._table.add(batch.rows, batch.id)

    @abstractmethod
    def _rows(self, messages: DataFrame) -> DataFrame:
        """Transform messages into rows to merge into the table."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""


class DailyClassCounts(MaterializedView):
    """Negative and positive cleaned review counts per arrival day (class balance before training)."""

    schema = "arrival_day string, negative bigint, positive bigint"

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .selectExpr("*", "negative / (negative + positive) AS negative_share")
        )

    def _rows(self, messages: DataFrame) -> DataFrame:
        labeled_df = clean_messages(messages).withColumn(
            "negative", is_negative().cast("bigint")
        )
        return labeled_df.selectExpr(
            "arrival_day", "negative", "1 - negative AS positive"
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_key(df, "arrival_day")


class NegativeBursts(MaterializedView):
    """Products with mostly negative reviews in a 24-hour window that slides every 6 hours."""

    schema = (
        "product_key string, period_start timestamp, reviews bigint, negative bigint"
    )
    fan_in = 8
    window, slide, min_reviews = "24 hours", "6 hours", 3

    def read(self) -> DataFrame:
        """Return the windows that currently qualify, computed from the stored per-slide counts."""
        window = F.window("period_start", self.window, self.slide)
        windowed_df = (
            super().read().select("product_key", window, "reviews", "negative")
        )
        return (
            _sum_by_key(windowed_df, "product_key", "window")
            .filter(f"reviews >= {self.min_reviews} AND 2 * negative > reviews")
            .selectExpr(
                "product_key", "window.start AS window_start", "reviews", "negative"
            )
        )

    def _rows(self, messages: DataFrame) -> DataFrame:
        return clean_messages(messages.filter("product_key IS NOT NULL")).select(
            "product_key",
            F.window("arrived_at", self.slide).start.alias("period_start"),
            F.expr("1L AS reviews"),
            is_negative().cast("bigint").alias("negative"),
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_key(df, "product_key", "period_start")


class RunningIdf(MaterializedView):
    """Document frequency and IDF weight per hash bucket over all cleaned reviews so far."""

    schema = "bucket int, doc_freq bigint"

    def read(self) -> DataFrame:
        return features.with_idf(super().read())

    def _rows(self, messages: DataFrame) -> DataFrame:
        return features.explode_doc_buckets(clean_messages(messages))

    def _merge(self, df: DataFrame) -> DataFrame:
        return _sum_by_key(df, "bucket")


class LatestReviews(MaterializedView):
    """The latest version of each review ``id``, taken from the message with the highest offset."""

    schema = (
        "id bigint, msg_offset bigint, arrived_at timestamp, rating int, content string, "
        "messages bigint"
    )
    fan_in = 8

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.quarantine = Quarantine(spark, f"{root}/quarantine")

    def _rows(self, messages: DataFrame) -> DataFrame:
        return parse_payloads(messages, ["id", "rating", "content"]).selectExpr(
            "id",
            "msg_offset",
            "arrived_at",
            "rating",
            "content",
            "1L AS messages",
            "IF(id IS NULL, payload, NULL) AS payload",
        )

    def _add(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            self.quarantine.add(
                batch_df.filter("id IS NULL"), "no review id", batch.key
            )
            self._table.add(batch_df.filter("id IS NOT NULL").drop("payload"), batch.id)

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_sql = "max_by(struct(msg_offset, arrived_at, rating, content), msg_offset) AS latest"
        merged_df = df.groupBy("id").agg(
            F.expr(latest_sql), F.sum("messages").alias("messages")
        )
        return merged_df.select("id", "latest.*", "messages")


def _sum_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    return df.groupBy(*key_cols).agg(*sum_exprs)
