"""A persisted aggregate that a stream updates incrementally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.folders import Folder, create_literal_df


class IncrementalTable:
    """Per-key aggregates, such as sums or the latest version, over all batches so far.

    ``merge`` combines rows with the same key and must be associative. Each batch publishes one
    segment, ``batches-<first>-<last>``, and executors hold no state.

    With a ``fan_in`` of 1, every segment is a full snapshot, which suits small tables. Otherwise a
    segment usually holds a single batch, so the cost of a batch is independent of table size.
    Compaction is tiered: every ``fan_in`` segments of one tier are merged into a segment of the
    next, which keeps read and write amplification logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int,
    ):
        self._spark = spark
        self._root = Folder(spark, root)
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in

    @property
    def checkpoint(self) -> str:
        """The input stream's checkpoint path, stored with the table since they share batch ids."""
        return f"{self._root.path}/_checkpoint"

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table. Replaying a committed batch is a no-op."""
        first_batch_id = self._first_in_entry(batch_id)
        if first_batch_id < batch_id:
            df = df.unionByName(self._stored(first_batch_id, batch_id - 1))
        self._root.publish(
            f"batches-{first_batch_id}-{batch_id}", self._merge(df).write.parquet
        )

    def read(self) -> DataFrame:
        last_batch_ids = [int(name.rpartition("-")[2]) for name in self._root.names()]
        if not last_batch_ids:
            return create_literal_df(self._spark, self._schema)
        return self._merge(self._stored(0, max(last_batch_ids)))

    def _first_in_entry(self, last_batch_id: int) -> int:
        if self._fan_in == 1:
            return 0
        num_batches = 1
        while (last_batch_id + 1) % (num_batches * self._fan_in) == 0:
            num_batches *= self._fan_in
        return last_batch_id + 1 - num_batches

    def _stored(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Read an inclusive range of batches from the fewest segments that cover it."""
        paths = []
        while last_batch_id >= first_batch_id:
            segment_start = self._first_in_entry(last_batch_id)
            paths.append(f"{self._root.path}/batches-{segment_start}-{last_batch_id}")
            last_batch_id = segment_start - 1
        return self._spark.read.schema(self._schema).parquet(*paths)
