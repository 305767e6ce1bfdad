"""Deterministic salting for large groups of duplicate rows, which hashing alone cannot split.

A random salt would change between task retries. Instead, duplicates are counted and regenerated
from their count in numbered salt buckets (the ``lot`` column), which are the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.session import shuffle_width

LOT_ROWS = 256


def salt_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``lot`` salt column so that at most ``LOT_ROWS`` identical rows share a salt.

    The first salt is null, which Spark's hash functions skip, so adding ``lot`` to a hash moves
    only the excess duplicates. If no ``doc_id`` exceeds the limit, only IDs are read and shuffled.
    """
    if df.groupBy("doc_id").count().filter(F.col("count") > LOT_ROWS).isEmpty():
        return df.withColumn("lot", F.lit(None).cast("long"))
    row_counts = df.select(F.struct("*").alias("row")).groupBy("row").count()
    salted = row_counts.withColumn(
        "lot", F.expr(f"explode(sequence(0, (count - 1) DIV {LOT_ROWS}))")
    )
    copy_number = F.expr(
        f"explode(sequence(1, least(count - lot * {LOT_ROWS}, {LOT_ROWS})))"
    )
    return (
        salted.repartition(shuffle_width(df), "row", "lot")
        .withColumn("member", copy_number)
        .select("row.*", F.nullifzero("lot").alias("lot"))
    )


def has_salted_rows(df: DataFrame) -> bool:
    """Return whether ``salt_duplicates`` salted any rows. Triggers no Spark job if it did not."""
    return not df.filter(F.col("lot").isNotNull()).isEmpty()
