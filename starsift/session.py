"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_TASK_BYTES = 8 << 20


def get_session(app_name: str = "starsift", master: str | None = None) -> SparkSession:
    """Get or create a session in the UTC time zone. Resources are set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    A local session without that setting gets a folder that lasts until it ends. A cluster must name
    storage that every executor reaches and that outlives any of them.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"{tempfile.gettempdir()}/starsift-{uuid.uuid4().hex}"
        Folder(spark, root).create_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    folder = Folder(spark, get_checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage and preserving its partitions."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table, so later reads get pruning and accurate size stats."""
    path = f"{scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class AppendOnlyTable:
    """An append-only scratch table that accumulates rows across loop iterations."""

    def __init__(self, first: DataFrame):
        self._reader = first.sparkSession.read.schema(first.schema)
        self._folder = scratch_folder(first.sparkSession, "table")
        self._parts: list[str] = []
        self.add(first)

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows read back from storage."""
        self._parts.append(f"{self._folder}/{len(self._parts)}")
        df.write.parquet(self._parts[-1])
        return self._reader.parquet(self._parts[-1])

    def read(self) -> DataFrame:
        return self._reader.parquet(*self._parts)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse within the context; lost blocks are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It may tune parallelism but must not affect results."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_width(df: DataFrame) -> int:
    """Return the shuffle partition count for compute-heavy processing of ``df``.

    An explicit count stops adaptive execution from coalescing small but expensive partitions. It is
    one per core, growing up to ``spark.sql.shuffle.partitions`` for large inputs.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        task_slots(df.sparkSession),
        min(shuffle_partitions, estimate_size_bytes(df) // _TASK_BYTES),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``action`` on each item as concurrent Spark jobs and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
