"""Ingest JSON Lines files into the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.admission import validate_payloads
from starsift.session import cached
from starsift.sources.folders import Folder, read_parquet
from starsift.sources.text_files import number_lines, stream_lines, with_scan_order
from starsift.sources.topics import BATCH_BYTES, Topic
from starsift.streaming.runner import MicroBatch, start

RECEIPT_SCHEMA = (
    "file_name string, landed_at timestamp, line_no bigint, msg_offset bigint, status string, "
    "msg string, rejected_line string"
)


class Gateway:
    """Publishes valid lines and writes a receipt (audit record) for every line under ``root``.

    Every line is assigned an offset, so rejected lines leave gaps in the topic. A message's
    timestamp is the arrival time of its source file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._receipts = Folder(spark, f"{root}/receipts")

    def start(
        self,
        input_dir: str,
        topic: Topic,
        interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            offset = F.col("position") + self._first_offset(batch.id)
            with cached(
                validate_payloads(with_scan_order(batch.rows), "line")
            ) as validated_df:
                numbered_df = number_lines(validated_df).withColumn(
                    "msg_offset", offset
                )
                messages = numbered_df.filter("status = 'admitted'").selectExpr(
                    "msg_offset",
                    "product_key",
                    "landed_at AS arrived_at",
                    "line AS payload",
                )
                topic.publish(messages, batch.key)
                receipts = numbered_df.selectExpr(
                    "* EXCEPT (line, product_key, path, position)",
                    "IF(status = 'admitted', NULL, line) AS rejected_line",
                )
                self._receipts.publish(str(batch.id), receipts.write.parquet)

        lines = stream_lines(self._spark, input_dir, batch_bytes)
        return start(lines, process_batch, self._checkpoint, interval)

    def receipts(self) -> DataFrame:
        """Return each line's source, offset and validation status, plus its text if rejected."""
        return read_parquet(self._spark, RECEIPT_SCHEMA, self._receipts.path)

    def _first_offset(self, batch_id: int) -> int:
        for prev_batch_id in reversed(range(batch_id)):
            receipts = read_parquet(
                self._spark, RECEIPT_SCHEMA, f"{self._receipts.path}/{prev_batch_id}"
            )
            max_offset = receipts.agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0
