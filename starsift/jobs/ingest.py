"""End-to-end ingestion pipeline from JSON-lines files to the lake and both search indexes.

files -> gateway -> raw -> raw index -> committed-raw -> speed layer -> lake
                                                                    -> processed
processed -> processed index -> committed-processed
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import format_date
from starsift.sources.lake import Lake
from starsift.sources.search_index import FileIndex, SearchIndex, indexed_offset
from starsift.sources.text_files import limit_listing_parallelism
from starsift.sources.topics import BATCH_BYTES, FileTopic, Quarantine, Topic
from starsift.streaming.gateway import Gateway
from starsift.streaming.indexer import index_then_forward
from starsift.streaming.runner import await_all
from starsift.streaming.speed_layer import Monitor, start_review_streams

STAGES = ("gateway", "raw-index", "speed-layer", "processed-index")


class IngestPipeline:
    """Runs the ingestion stages and stores their outputs under ``root``.

    Topics and indexes default to folders under ``root``; pass ``make_topic`` and ``make_index``
    factories to create other implementations by name. Each stage reads only the previous stage's
    output, at most ``batch_bytes`` per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        make_topic: Callable[[str], Topic] | None = None,
        make_index: Callable[[str], SearchIndex] | None = None,
        monitor: Monitor | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        def make_file_topic(name: str) -> Topic:
            return FileTopic(spark, f"{root}/topics/{name}", batch_bytes=batch_bytes)

        make_topic = make_topic or make_file_topic
        make_index = make_index or (
            lambda name: FileIndex(spark, f"{root}/indexes", name)
        )
        layers = ("raw", "processed")
        self.gateway = Gateway(spark, f"{root}/gateway")
        self.lake = Lake(spark, f"{root}/lake")
        self.topics = {
            name: make_topic(name)
            for layer in layers
            for name in (layer, f"committed-{layer}")
        }
        self.indexes = {layer: make_index(layer) for layer in layers}
        self.quarantines = {
            layer: Quarantine(spark, f"{root}/quarantine/{layer}") for layer in layers
        }
        self._spark = spark
        self._checkpoints = f"{root}/checkpoints"
        self._monitor = monitor
        self._batch_bytes = batch_bytes

    def run(
        self,
        input_dir: str,
        stages: Sequence[str] = STAGES,
        interval: str | None = None,
    ) -> None:
        """Process ``input_dir`` one stage at a time, or continuously if ``interval`` is set."""
        queries = []
        with limit_listing_parallelism(self._spark):
            for stage in sorted(stages, key=STAGES.index):
                queries += self._start(stage, input_dir, interval)
                if interval is None:
                    await_all(queries)
            await_all(queries)

    def account(self) -> DataFrame:
        """Count the lines each stage wrote to its file-backed output, per file and arrival day."""
        offsets_by_stage = {
            "admitted": self.topics["raw"].read().select("msg_offset"),
            "indexed": self.indexes["raw"].read().select(indexed_offset()),
            "archived": self.lake.read().select("review_id"),
            "published": self.topics["committed-processed"].read().select("msg_offset"),
        }
        stages = list(offsets_by_stage)
        tagged_dfs = (
            df.withColumn("stage", F.lit(stage))
            for stage, df in offsets_by_stage.items()
        )
        all_offsets = reduce(DataFrame.union, tagged_dfs)
        counts_by_offset = all_offsets.groupBy("msg_offset").agg(
            *(F.expr(f"count_if(stage = '{stage}') AS {stage}") for stage in stages)
        )
        return (
            self.gateway.receipts()
            .join(counts_by_offset, "msg_offset", "left")
            .fillna(0, stages)
            .groupBy("file_name", format_date("landed_at").alias("arrival_day"))
            .agg(
                F.count("*").alias("lines"),
                *(F.sum(stage).alias(stage) for stage in stages),
            )
        )

    def _start(
        self, stage: str, input_dir: str, interval: str | None
    ) -> list[StreamingQuery]:
        checkpoint = f"{self._checkpoints}/{stage}"
        if stage == "gateway":
            return [
                self.gateway.start(
                    input_dir, self.topics["raw"], interval, self._batch_bytes
                )
            ]
        if stage == "speed-layer":
            source = self.topics["committed-raw"]
            processed = self.topics["processed"]
            return start_review_streams(
                source, self.lake, processed, checkpoint, interval, self._monitor
            )
        layer = stage.removesuffix("-index")
        source = self.topics[layer]
        committed = self.topics[f"committed-{layer}"]
        index = self.indexes[layer]
        quarantine = self.quarantines[layer]
        return [
            index_then_forward(
                source, index, committed, quarantine, checkpoint, interval
            )
        ]
