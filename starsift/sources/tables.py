"""Readers for the input tables, each a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import TABLES
from starsift.session import estimate_size_bytes, task_slots
from starsift.sources.lake import Lake
from starsift.sources.topics import FileTopic

# Below this many bytes per core, a few files rarely hold enough row groups for every core.
_SPREAD_BYTES_PER_SLOT = 32 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema; ``spread`` applies ``repartition_if_small``."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return repartition_if_small(df) if spread else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a small scan before expensive per-row work, such as parsing.

    A small table with fewer files than cores is repartitioned across all cores. Large tables are
    returned unchanged to avoid a shuffle.
    """
    return (
        df.repartition(task_slots(df.sparkSession)) if _has_low_parallelism(df) else df
    )


def open_table_as_topic(spark: SparkSession, data_dir: str, name: str) -> FileTopic:
    """Open a stored message log as a topic without copying it."""
    return FileTopic(spark, table_path(data_dir, name), TABLES[name])


def load_table_into_lake(
    spark: SparkSession, data_dir: str, root: str, day: str | None = None
) -> Lake:
    """Load the archive table, optionally filtered to one ``day``, into a new lake at ``root``."""
    lake = Lake(spark, root)
    archive_df = read_table(spark, data_dir, "review_lake")
    lake.append(
        archive_df if day is None else archive_df.filter(archive_df.arrival_day == day)
    )
    return lake


def get_latest_day(spark: SparkSession, data_dir: str) -> str:
    """Return the archive table's latest arrival day, or an empty string if it has no rows."""
    archive_df = read_table(spark, data_dir, "review_lake")
    return archive_df.selectExpr("max(arrival_day)").first()[0] or ""


def _has_low_parallelism(df: DataFrame) -> bool:
    """Return whether scanning ``df`` is likely to leave cores idle."""
    num_slots = task_slots(df.sparkSession)
    is_small = estimate_size_bytes(df) < num_slots * _SPREAD_BYTES_PER_SLOT
    return is_small and len(df.inputFiles()) < num_slots
