"""Prefix sums over groups of any size, for sort keys distributed uniformly over a known range.

The range is partitioned into bands. Running totals are computed within each band, then offset by
the totals of the preceding bands. With about sqrt(row count) bands, no window partition holds many
more rows than that. The sums do not depend on the number of bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.corpus import settle

Order = Sequence[Column | str]


def choose_band_bits(num_rows: int) -> int:
    """Return log2 of a suitable number of bands for ``num_rows`` rows."""
    return max(1, num_rows.bit_length() // 2)


def hash_band(hash_col: str, num_rows: int) -> Column:
    """Return the band for rows ordered by the 64-bit hash in ``hash_col``."""
    return F.shiftright(hash_col, 64 - choose_band_bits(num_rows))


def with_rank(df: DataFrame, output_col: str, order_by: Column) -> DataFrame:
    """Add ``output_col``: the zero-based row number by ``order_by``, whose distribution is unknown.

    The bands are range partitions. Spark samples their bounds, so they are materialized before use.
    """
    partitioned = settle(
        df.repartitionByRange(order_by).withColumn("range", F.spark_partition_id())
    )
    return with_prefix_sum(
        partitioned, output_col, F.lit(1), [], F.col("range"), [order_by]
    ).drop("range")


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    band: Column,
    order_by: Order,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value`` per non-null ``group_cols`` key.

    ``band`` must be non-decreasing in ``order_by``. ``df`` is read twice, so materialize it first.
    """

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Order
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    keys = [*group_cols, "band"]
    banded = df.withColumn("band", band)
    band_totals = banded.groupBy(*keys).agg(F.sum(value).alias("total"))
    band_offsets = band_totals.select(
        *keys, sum_preceding(F.col("total"), group_cols, ["band"]).alias("band_start")
    )
    return (
        banded.withColumn(output_col, sum_preceding(value, keys, order_by))
        .join(band_offsets, keys)
        .select(
            *df.columns, (F.col(output_col) + F.col("band_start")).alias(output_col)
        )
    )
