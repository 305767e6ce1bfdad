"""Streaming inference on incoming reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.ml.classifiers import score
from starsift.operators.reviews import clean_messages
from starsift.operators.sampling import with_label
from starsift.sources.folders import Folder, read_parquet
from starsift.sources.topics import Topic
from starsift.streaming.runner import MicroBatch, start

SCORE_SCHEMA = "msg_offset bigint, label int, probability double, prediction int"


class LiveScores:
    """A table under ``root`` with one model score per cleaned message."""

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self._table = Folder(spark, f"{root}/table")

    def start(
        self, source: Topic, model: PipelineModel, interval: str | None = None
    ) -> StreamingQuery:
        def append_batch(batch: MicroBatch) -> None:
            self._table.publish(batch.key, batch.rows.write.parquet)

        scored_df = score(model, with_label(clean_messages(source.stream())))
        scores = scored_df.select("msg_offset", "label", "probability", "prediction")
        return start(scores, append_batch, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return read_parquet(self._table.spark, SCORE_SCHEMA, self._table.path)
