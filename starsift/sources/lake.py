"""The review data lake: plain Parquet partitioned by arrival day.

Streams, batch merges and compaction all share the same partition directories. Streams therefore
append through ``append_once`` instead of Spark's file sink, whose metadata log would hide files
added by other jobs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.reviews import with_value_struct
from starsift.schemas import LAKE_ROW
from starsift.sources.folders import Folder, for_each_concurrently, create_literal_df

DAY_COLUMN = "arrival_day"
TARGET_FILE_BYTES = 128 << 20


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._own_records: dict[str, Folder] = {}

    def days(self) -> list[str]:
        """Return the days that have a partition, in ascending order."""
        return sorted(
            {
                _parse_partition_day(name)
                for _, names in self._locations()
                for name in names
            }
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``days`` without listing files in the others."""
        scans = []
        for base_dir, names in self._locations():
            paths = [
                (base_dir / name).path
                for name in names
                if days is None or _parse_partition_day(name) in days
            ]
            if paths:
                reader = self.spark.read.schema(LAKE_ROW).option(
                    "basePath", base_dir.path
                )
                scans.append(reader.parquet(*paths))
        return reduce(
            DataFrame.unionByName, scans, create_literal_df(self.spark, LAKE_ROW)
        )

    def read_day(self, day: str) -> DataFrame:
        return self.read([day])

    def file_counts(self) -> dict[str, int]:
        """Return the number of data files in each day partition."""
        return {
            _parse_partition_day(name): (self.root / name).file_count()
            for name in _list_day_partitions(self.root)
        }

    def append(self, reviews: DataFrame, rebalance: bool = True) -> None:
        """Append reviews by day partition; without ``rebalance``, write a file per task and day."""
        output_df = (
            _repartition_by_day(reviews) if rebalance else with_value_struct(reviews)
        )
        output_df.write.parquet(self.root.path, mode="append", partitionBy=DAY_COLUMN)

    def append_once(self, reviews: DataFrame, batch_key: str) -> None:
        """Idempotently append batch ``<stream>-<number>``; a retry completes an interrupted append.

        The batch is fully staged before its files are moved into the lake. The emptied staging
        directory serves as the commit marker. A stream only ever replays its last batch, so a run
        deletes its own previous marker once the next batch is committed.
        """
        staging_root = self.root / "_appends"
        stream_id = batch_key.rpartition("-")[0]
        is_new = staging_root.publish(
            batch_key,
            _repartition_by_day(reviews).write.partitionBy(DAY_COLUMN).parquet,
        )
        self._move_in(
            staging_root / batch_key, _list_day_partitions(staging_root / batch_key)
        )
        if is_new:
            if stream_id in self._own_records:
                self._own_records[stream_id].discard()
            self._own_records[stream_id] = staging_root / batch_key

    def add_missing(
        self, reviews: DataFrame, join_keys: Sequence[str] = ("review_id",)
    ) -> None:
        """Append reviews whose keys are not in the lake, touching only partitions with new rows."""
        self.append(
            reviews.join(self.read().select(*join_keys), list(join_keys), "left_anti")
        )

    def compact(
        self, days: Collection[str] | None = None, file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact fragmented partitions into files of about ``file_bytes`` and return their days.

        A partition is swapped only if the rewritten row count matches its current row count.
        Moving the old directory out atomically switches readers to the new files, so a crash at
        any point neither loses nor duplicates rows. Old files are moved to ``_retired``, for the
        storage retention policy to expire. Run one compaction at a time, and only on partitions
        that no stream is still writing to.
        """
        self._finish_swaps()
        target_file_counts = {}
        for name in _list_day_partitions(self.root):
            if days is None or _parse_partition_day(name) in days:
                target_count = max(1, math.ceil((self.root / name).size() / file_bytes))
                if target_count < (self.root / name).file_count():
                    target_file_counts[_parse_partition_day(name)] = target_count
        if not target_file_counts:
            return []

        run_dir = self.root / "_compacting" / uuid.uuid4().hex
        staged_lake = Lake(self.spark, (run_dir / "new").path)
        self._in_files(target_file_counts).write.partitionBy(DAY_COLUMN).parquet(
            staged_lake.root.path
        )
        counts_before, counts_after = (
            dict(lake.read(target_file_counts).groupBy(DAY_COLUMN).count().collect())
            for lake in (self, staged_lake)
        )
        if mismatched_days := [
            day
            for day in target_file_counts
            if counts_before.get(day) != counts_after.get(day)
        ]:
            raise RuntimeError(
                f"the row counts of {mismatched_days} changed; no day was replaced"
            )

        (run_dir / "old").create()
        for name in _list_day_partitions(staged_lake.root):
            (self.root / name).move_to(run_dir / "old" / name)
            self._move_in(staged_lake.root, [name])
        self._finish_swaps()
        return list(target_file_counts)

    def _in_files(self, file_counts: dict[str, int]) -> DataFrame:
        """Read the given days and repartition them evenly, one Spark partition per output file."""
        partition_offsets = accumulate(file_counts.values(), initial=0)
        layout_df = create_literal_df(
            self.spark,
            f"{DAY_COLUMN} string, files int, first_file int",
            zip(file_counts, file_counts.values(), partition_offsets),
        )
        partition_id = F.expr("int(first_file + pmod(xxhash64(review_id), files))")
        return (
            self.read(file_counts)
            .join(layout_df, DAY_COLUMN)
            .repartitionById(sum(file_counts.values()), partition_id)
            .drop("files", "first_file")
            .sortWithinPartitions(DAY_COLUMN, "review_id")
        )

    def _locations(self) -> list[tuple[Folder, list[str]]]:
        """Return (base directory, partition names) for the root and each unfinished compaction."""
        pending_swaps = [
            (run_dir / "new", _list_day_partitions(run_dir / "old"))
            for _, run_dir in self._compactions()
        ]
        return [(self.root, _list_day_partitions(self.root)), *pending_swaps]

    def _compactions(self) -> list[tuple[str, Folder]]:
        compaction_root = self.root / "_compacting"
        return [
            (run_id, compaction_root / run_id) for run_id in compaction_root.names()
        ]

    def _finish_swaps(self) -> None:
        for run_id, run_dir in self._compactions():
            self._move_in(run_dir / "new", _list_day_partitions(run_dir / "old"))
            (self.root / "_retired").create()
            run_dir.move_to(self.root / "_retired" / run_id)

    def _move_in(self, source: Folder, partition_names: Sequence[str]) -> None:
        moves = []

        def prepare_moves(staging_dir: Folder, target_dir: Folder) -> None:
            target_dir.create()
            moves.extend(
                [
                    (staging_dir / file, target_dir / file)
                    for file in staging_dir.names()
                ]
            )

        for_each_concurrently(
            prepare_moves,
            ((source / name, self.root / name) for name in partition_names),
        )
        for_each_concurrently(Folder.move_to, moves)


def _repartition_by_day(reviews: DataFrame) -> DataFrame:
    """Return lake rows rebalanced by day to avoid small files; skewed days span multiple tasks."""
    return with_value_struct(reviews.hint("rebalance", DAY_COLUMN))


def _list_day_partitions(parent: Folder) -> list[str]:
    return [name for name in parent.names() if name.startswith(f"{DAY_COLUMN}=")]


def _parse_partition_day(partition_name: str) -> str:
    return unquote(partition_name.partition("=")[2])
