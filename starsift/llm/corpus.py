"""Shared helpers for corpus operators: table readers, row keys and materialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import materialize, settings
from starsift.sources.tables import repartition_if_small, table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows even when IDs are duplicated or null.

    ``extra_cols`` names additional string columns to include. The key is cast to the type it has
    when read from Parquet, since a mismatch in field nullability would cause an extra shuffle.
    """
    fields = ", ".join(
        ["doc_id: long", "text_hash: long", *(f"{name}: string" for name in extra_cols)]
    )
    return F.struct("doc_id", F.xxhash64("text"), *extra_cols).cast(f"struct<{fields}>")


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each ``key`` with the full ``row`` nested in a struct to avoid column name clashes."""
    return docs.select(row_key(*extra_cols).alias("key"), F.struct("*").alias("row"))


def deduplicate_with_counts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the output of ``to_keyed_rows`` by key, with each key's count in ``copies``.

    Map-side aggregation keeps large groups of duplicates from being shuffled to a single task. If
    all IDs are unique, only the IDs are shuffled.
    """
    keyed = to_keyed_rows(docs, *extra_cols)
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return keyed.withColumn("copies", F.lit(1).cast("long"))
    return keyed.groupBy("key").agg(
        F.first("row").alias("row"), F.count("*").alias("copies")
    )


def held_out() -> Column:
    """Return whether a document is in the 25% held out from all training; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~held_out())


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files.

    Downstream stages recover from that table if an executor is lost, and a multi-step job needs
    local disk for only one step at a time.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_to_path(df: DataFrame, path: str) -> None:
    """Like ``settle``, but write to a new directory that persists after the application exits."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
