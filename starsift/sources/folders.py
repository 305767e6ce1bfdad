"""Directory operations and atomic publishing on any Hadoop file system.

Spark writes the data; this module only lists, creates and renames paths. Data written by an earlier
run or another program is never deleted: output is superseded by publishing a new version beside it.
Like Spark's streaming checkpoints, publishing relies on the file system's atomic rename.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Writer = Callable[[str], None]

_MAX_CONCURRENT_CALLS = 32


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._path_class, child._fs = self._path_class, self._fs
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _handle(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def mounted_path(self) -> str | None:
        """Return the absolute local path, or ``None`` if this is not a ``file:`` location."""
        uri = self._fs.makeQualified(self._handle).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._handle)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def children(self) -> list[Folder]:
        return [self / name for name in self.names()]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._handle).getLength()

    def file_count(self) -> int:
        """Count the files under this directory, recursively."""
        return self._fs.getContentSummary(self._handle).getFileCount()

    def create(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._handle)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._handle)
        self._fs.deleteOnExit(self._handle)

    def discard(self) -> None:
        """Delete this directory recursively. Use only if the caller created it in this run."""
        self._fs.delete(self._handle, True)

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._handle, epoch_millis, -1)

    def publish(self, name: str, write_fn: Writer) -> bool:
        """Call ``write_fn`` on a hidden staging path, then atomically rename it to ``name``.

        An existing target is already complete and is left unchanged, so the call is idempotent.
        Returns whether anything was written.
        """
        target = self / name
        if target.exists():
            return False
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir.path)
            staging_dir.move_to(target)
        except Exception:
            staging_dir.discard()
            raise
        return True


class VersionedOutput:
    """An output stored as versions ``v000001``, ``v000002``, ...; the latest is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    def path(self, version: int) -> str:
        return f"{self.root.path}/v{version:06d}"

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        versions = (
            int(name[1:]) for name in self.root.names() if re.fullmatch(r"v\d+", name)
        )
        return max(versions, default=0)

    def current(self) -> str | None:
        """Return the path of the latest version, if any."""
        version = self.latest()
        return self.path(version) if version else None

    def publish(self, write_fn: Writer) -> str:
        """Write the next version and return its path."""
        version = self.latest() + 1
        self.root.publish(f"v{version:06d}", write_fn)
        return self.path(version)


class SnapshotTable:
    """A Parquet table that each run replaces with a full snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, root)

    def replace(self, df: DataFrame) -> str:
        return self._versions.publish(df.write.parquet)

    def read(self) -> DataFrame:
        path = self._versions.current()
        if path is None:
            raise FileNotFoundError(
                f"nothing was written to {self._versions.root.path} yet"
            )
        return self._spark.read.parquet(path)


def for_each_concurrently(
    func: Callable[..., None], arg_tuples: Iterable[Sequence]
) -> None:
    """Run file system calls in a thread pool, since they are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        for future in [pool.submit(func, *args) for args in arg_tuples]:
            future.result()


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation; reading it starts no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, skipping missing paths."""
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    if not existing_paths:
        return create_literal_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*existing_paths)
    )
