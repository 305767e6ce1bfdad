"""Partitioned text output on a mounted file system, using the same layout as Spark's writer.

Without its native library, Hadoop spawns a ``chmod`` process for every local directory and file it
creates, and the driver then commits the directories sequentially. With many small files this
overhead dominates the write, so here each task writes its own part files directly.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Spark escapes in partition directory names.
_CHARS_TO_ESCAPE = re.compile(rb"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_parts(
    sorted_df: DataFrame, output_dir: str, partition_cols: Sequence[str]
) -> None:
    """Write ``line`` to the local ``output_dir``; partitions must be sorted by ``partition_cols``.

    Each part file is committed atomically, and a retried task overwrites its own output.
    """
    write_id = uuid.uuid4()

    def iter_partition_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["values"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            chunks = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))
            yield from zip(runs.values.to_pylist(), chunks.to_pylist())

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05d}-{write_id}.txt".encode()
        for partition_key, chunks in groupby(
            iter_partition_chunks(batches), itemgetter(0)
        ):
            escaped = _CHARS_TO_ESCAPE.sub(
                lambda match: b"%%%02X" % ord(match[0]), partition_key
            ).split(b"\0")
            path_segments = (
                name.encode() + b"=" + value
                for name, value in zip(partition_cols, escaped, strict=True)
            )
            partition_dir = os.path.join(output_dir.encode(), *path_segments)
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = os.path.join(
                partition_dir, b".%b.%d" % (file_name, task_context.taskAttemptId())
            )
            with open(temp_path, "wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            os.replace(temp_path, os.path.join(partition_dir, file_name))
        return iter(())

    encoded_df = sorted_df.select(
        F.concat_ws("\0", *map(_partition_value, partition_cols))
        .cast("binary")
        .alias("values"),
        F.concat_ws("", "line", F.lit("\n")).cast("binary").alias("line"),
    )
    encoded_df.mapInArrow(write_partition, encoded_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _partition_value(name: str) -> Column:
    value = F.make_valid_utf8(F.col(name).cast("string"))
    return F.when(value != "", value).otherwise("__HIVE_DEFAULT_PARTITION__")
