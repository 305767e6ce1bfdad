"""Read and write line-delimited text: URL lists, product lists, review dumps and JSON Lines input.

A logical *file* is either a plain file or a Spark partition directory ``file_name=<name>`` of
numbered part files. Part files let tasks process a large list in parallel while preserving order.

Writes round-trip losslessly. Lines that plain text would corrupt (those with a line feed or a
leading byte order mark) are escaped in part files as ``ESC hex:<name>:<line>``, with the line
hex-encoded. If a file name is not a valid directory name, the file is stored under the name's hash
and every line is escaped, with the original name included. Plain files are never decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.session import (
    materialize,
    settings,
    shuffle_width,
    run_concurrently,
    task_slots,
)
from starsift.sources.folders import Folder, VersionedOutput, create_literal_df
from starsift.sources.mounted_parts import write_parts
from starsift.sources.topics import UNLIMITED_FILE_AGE, BATCH_BYTES

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Skip Hadoop's local checksum files, which fail validation once a list is edited.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Range partitions balance line counts but not file counts, so use more of them to reduce skew.
_TASKS_PER_SHARE = 3

_MAX_BROADCAST_SPLITS = 100_000

# Spark's default file open cost of 4 MiB would launch a task for every 32 small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(128 << 10)}

_ESCAPE_PREFIX = "\x1bhex:"
_ESCAPED_LINE_PATTERN = rf"^{_ESCAPE_PREFIX}(=[0-9A-F]*+)?:([0-9A-F]*+)\z"

# Names that Spark ignores or reads as null, and the maximum byte length of an escaped name.
_RESERVED_NAME_PATTERN = r"^(__HIVE_DEFAULT_PARTITION__)?\z|\._COPYING_\z|\x00"
_MAX_NAME_BYTES = 240

_PART_FILE_PATTERN = r"/part-\d+-[^/]*\z"
_LINE_SCHEMA = "file_name string, line_no bigint, line string"
_MANIFEST_SCHEMA = "file_name string, version int"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one per directory."""
    parallelism = str(task_slots(spark))
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def write_lines(
    lines: DataFrame,
    path: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write the ``line`` column as text, sorted by ``order`` and partitioned by ``by``."""
    sort_cols = [*by, *order]
    num_partitions = shuffle_width(lines) * (_TASKS_PER_SHARE if by else 1)
    encoded_df = lines.withColumns(_encode_for_storage(named="file_name" in by))
    sorted_df = encoded_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    folder = Folder(lines.sparkSession, path)
    mounted_path = folder.mounted_path() if by else None
    if mounted_path and mode == "append":
        _write_mounted(sorted_df, path, by)
    elif mounted_path and not folder.exists():
        parent, _, name = mounted_path.rpartition("/")
        parent_folder = Folder(lines.sparkSession, f"file:{parent}/.")
        parent_folder.publish(
            name, lambda staging_path: _write_mounted(sorted_df, staging_path, by)
        )
    else:
        sorted_df.select(*by, "line").write.mode(mode).options(
            **_RAW_LOCAL_FS_OPTIONS
        ).partitionBy(*by).text(path)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all text files under ``paths`` as ``file_name``, ``line_no`` (1-based) and ``line``.

    The files are read eagerly and only once.
    """
    return number_lines(_scan_lines(spark, paths)).select(
        "file_name", "line_no", "line"
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, batching whole files up to ``batch_bytes``."""
    Folder(spark, folder).create()
    limits = {"maxFileAge": UNLIMITED_FILE_AGE, "maxBytesPerTrigger": batch_bytes}
    return _with_file_metadata(
        spark.readStream.options(**_READ_OPTIONS, **limits).text(folder)
    )


def with_scan_order(lines: DataFrame) -> DataFrame:
    """Add ``scan_order``, an ID that is consecutive within each input split."""
    return lines.withColumn("scan_order", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the ``file_name``, ``landed_at``, ``line_no`` and ``position`` columns.

    ``lines`` must be the cached or materialized output of ``with_scan_order``. Only per-split
    counts are shuffled, unless there are too many splits to broadcast.

    ``line_no`` is 1-based within a file; ``position`` is 0-based across all files, oldest first.
    ``landed_at`` is parsed from a ``landed_at=<epoch microseconds>`` directory, falling back to the
    file's modification time.
    """
    splits = _summarize_input_splits(lines)
    collected_splits = splits.limit(_MAX_BROADCAST_SPLITS + 1).toArrow()
    if collected_splits.num_rows <= _MAX_BROADCAST_SPLITS:
        splits = F.broadcast(
            lines.sparkSession.createDataFrame(collected_splits, splits.schema)
        )
    return (
        lines.join(splits, ["path", "split_start"])
        .withColumn("line_no", F.expr("scan_order + to_line_no"))
        .withColumn("position", F.expr("scan_order + to_position"))
        .drop(
            "split_start",
            "modified",
            "stored_name",
            "scan_order",
            "to_line_no",
            "to_position",
        )
    )


def _write_mounted(sorted_df: DataFrame, path: str, by: Sequence[str]) -> None:
    folder = Folder(sorted_df.sparkSession, path)
    folder.create()
    write_parts(sorted_df, folder.mounted_path(), by)
    Path(folder.mounted_path(), "_SUCCESS").touch()


def _encode_for_storage(named: bool) -> dict[str, Column]:
    """Return expressions that encode ``line`` and, if ``named``, ``file_name`` for storage."""
    needs_escape = F.col("line").rlike(f"\n|^\ufeff|^{_ESCAPE_PREFIX}")
    encoded_name = F.lit("")
    columns = {}
    if named:
        dir_name = F.regexp_replace("file_name", r"[\x00-\x7f&&[^\w.-]]", "%XX")
        too_long = F.octet_length(dir_name) > _MAX_NAME_BYTES
        is_invalid_name = F.col("file_name").rlike(_RESERVED_NAME_PATTERN) | too_long
        encoded_name = F.when(
            is_invalid_name, F.concat(F.lit("="), F.hex("file_name"))
        ).otherwise("")
        columns["file_name"] = F.when(
            is_invalid_name, F.sha2("file_name", 256)
        ).otherwise(F.col("file_name"))
        needs_escape |= is_invalid_name
    escaped_line = F.concat(
        F.lit(_ESCAPE_PREFIX), encoded_name, F.lit(":"), F.hex("line")
    )
    return columns | {
        "line": F.when(needs_escape, escaped_line).otherwise(F.col("line"))
    }


def _summarize_input_splits(lines: DataFrame) -> DataFrame:
    """Return one row per input split, with the offsets that map ``scan_order`` to line numbers.

    Paths are parsed in parallel. The window functions then run on a single partition, which is
    safe because the row count is no larger than Spark's own file listing.
    """
    is_part_file = F.col("path").rlike(_PART_FILE_PATTERN)
    landed_at = F.timestamp_micros(_extract_path_number("/landed_at="))
    splits = (
        lines.groupBy("path", "split_start", "modified")
        .agg(
            F.count("*").alias("count"),
            F.min("scan_order").alias("first"),
            F.max("stored_name").alias("stored_name"),
        )
        .withColumn("file", F.regexp_replace("path", _PART_FILE_PATTERN, ""))
        .withColumn("part", F.when(is_part_file, _extract_path_number("/part-")))
        .withColumn("landed_at", F.coalesce(landed_at, "modified"))
        .withColumn("file_name", F.coalesce("stored_name", _file_name()))
        .repartition(1)
    )
    file_window = Window.partitionBy("file").orderBy("part", "path", "split_start")
    file_landed_at = F.min("landed_at").over(Window.partitionBy("file"))
    global_window = Window.orderBy(
        file_landed_at, "file", "part", "path", "split_start"
    )
    return splits.select(
        "path",
        "split_start",
        "landed_at",
        "file_name",
        (F.sum("count").over(file_window) - F.expr("count + first - 1")).alias(
            "to_line_no"
        ),
        (F.sum("count").over(global_window) - F.expr("count + first")).alias(
            "to_position"
        ),
    )


def _scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    with limit_listing_parallelism(spark):
        lines = _with_file_metadata(
            spark.read.options(**_READ_OPTIONS).text(list(paths))
        )
    with settings(spark, _SMALL_FILES_CONF):
        return materialize(with_scan_order(lines))


def _with_file_metadata(text: DataFrame) -> DataFrame:
    value = F.col("value")
    path = F.col("_metadata.file_path")
    is_escaped = (
        value.startswith(_ESCAPE_PREFIX)
        & value.rlike(_ESCAPED_LINE_PATTERN)
        & path.rlike(_PART_FILE_PATTERN)
    )
    encoded_name, encoded_line = (
        F.regexp_extract(value, _ESCAPED_LINE_PATTERN, group) for group in (1, 2)
    )
    stored_name = F.unhex(F.substr(encoded_name, F.lit(2))).cast("string")
    return text.select(
        F.when(is_escaped, F.unhex(encoded_line).cast("string"))
        .otherwise(value)
        .alias("line"),
        F.when(is_escaped & (encoded_name != ""), stored_name).alias("stored_name"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def _extract_path_number(prefix: str) -> Column:
    return F.regexp_extract("path", rf"(?s)^.*{prefix}(-?\d+)", 1).try_cast("bigint")


def _file_name() -> Column:
    def percent_decode(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    # Decode twice: paths are URI-encoded, on top of Spark's own escaping of partition values.
    name = percent_decode(F.substring_index("file", "/", -1))
    partition_value = percent_decode(F.regexp_replace(name, "^file_name=", ""))
    return F.when(name.startswith("file_name="), partition_value).otherwise(name)


class TextList:
    """A versioned list of lines that is fully overwritten on each run."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, root)

    def replace(self, lines: DataFrame, order: Sequence[str]) -> str:
        """Publish the ``line`` column sorted by ``order`` and return the new version's path."""
        return self._versions.publish(
            lambda staging_path: write_lines(lines, staging_path, order)
        )

    def read(self) -> DataFrame:
        current_path = self._versions.current()
        lines = (
            read_lines(self._spark, current_path)
            if current_path
            else create_literal_df(self._spark, _LINE_SCHEMA)
        )
        return lines.select("line_no", "line")


class TextFiles:
    """A versioned set of named files, where each run overwrites only a subset.

    Each version contains the files written by that run and a manifest that maps every file to its
    current version, so a run's changes become visible to readers atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, root)

    def replace(
        self, lines: DataFrame, order: Sequence[str], names: DataFrame | None = None
    ) -> str:
        """Overwrite files from (``file_name``, ``line``) rows and return the new version's path.

        If some files should become empty, pass the full list of files to overwrite as ``names``.
        """
        latest_version = self._versions.latest()
        if not latest_version and self._versions.root.names():
            raise FileExistsError(
                f"{self._versions.root.path} holds another program's files"
            )
        new_entries = (lines if names is None else names).select(
            "file_name", F.lit(latest_version + 1).alias("version")
        )
        entries_by_file = new_entries.unionByName(
            self._contents(latest_version)
        ).groupBy("file_name")
        manifest = entries_by_file.agg(F.max("version").alias("version"))

        def write_version(staging_path: str) -> None:
            run_concurrently(
                self._spark,
                lambda: write_lines(
                    lines, staging_path, order, by=["file_name"], mode="append"
                ),
                lambda: manifest.write.parquet(f"{staging_path}/_meta/contents"),
            )

        return self._versions.publish(write_version)

    def names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including empty files."""
        return self._contents(self._versions.latest()).select("file_name")

    def read(self) -> DataFrame:
        """Read the current files as ``file_name``, ``line_no``, ``line`` and ``version``."""
        manifest = self._contents(self._versions.latest())
        active_versions = [
            row.version for row in manifest.select("version").distinct().collect()
        ]
        if not active_versions:
            return create_literal_df(self._spark, f"{_LINE_SCHEMA}, version int")
        scanned_df = _scan_lines(
            self._spark, [self._versions.path(v) for v in active_versions]
        )
        version = F.regexp_extract("path", r"/v(\d+)/[^/]+/[^/]+\z", 1).cast("int")
        lines = number_lines(scanned_df).withColumn("version", version)
        current_lines = lines.join(manifest, ["file_name", "version"], "left_semi")
        return current_lines.select("file_name", "line_no", "line", "version")

    def _contents(self, version: int) -> DataFrame:
        if not version:
            return create_literal_df(self._spark, _MANIFEST_SCHEMA)
        path = f"{self._versions.path(version)}/_meta/contents"
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
