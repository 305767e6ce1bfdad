"""Running totals and row numbers over a whole table or a huge group, shared among many tasks.

The 64 bits of the ordering column are cut into three levels of nested ranges. A row is ranked only
within its smallest range, and the totals of the ranges before it are added. Since ordering values
are unique, the size of every window is bounded whatever the data, and nothing is sampled or
collected, so a recomputed task gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A smallest range spans 2^18 values and a middle one 2^23 of those. The one window above them
# sees a row for every 2^41 values, which for real offsets is a single row.
_LEVEL_BITS = (18, 23)


def with_running_total(
    df: DataFrame, value: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows of lesser ``order``, and ``total``.

    Both are taken within each group of the non-null columns ``by``, in which the integer ``order``
    must be unique.
    """
    return _compute_running_totals(df, value, order, by, _LEVEL_BITS)


def with_position(
    df: DataFrame, order: str, by: Sequence[str] = (), start: int = 0
) -> DataFrame:
    """Add ``position``, the rank by the unique integer ``order``, and the group's ``total``."""
    numbered = with_running_total(df, "1", order, by)
    return numbered.withColumn("position", F.expr(f"before + {start}")).drop("before")


def _compute_running_totals(
    df: DataFrame, value: str, order: str, by: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    if not levels:
        return df.selectExpr(
            "*",
            f"{_exclusive_prefix_sum_sql(value, order, by)} AS before",
            f"sum({value}) OVER ({_partition_by_clause(by)}) AS total",
        )
    range_id = f"_range_{len(levels)}"
    group = [*by, range_id]
    # A range id that cannot be null spares the joins their filters, so both uses of ``ranges``
    # keep the same plan and share one scan.
    shifted = f"shiftright(coalesce(bigint({order}), 0), {levels[0]})"
    rows = df.selectExpr("*", f"{shifted} AS {range_id}")
    ranges = rows.groupBy(*group).agg(F.expr(f"sum({value}) AS _sum"))
    starts = _compute_running_totals(ranges, "_sum", range_id, by, levels[1:]).drop(
        "_sum"
    )
    # The window has already partitioned and sorted the rows as a merge join needs them.
    return (
        rows.selectExpr(
            "*", f"{_exclusive_prefix_sum_sql(value, order, group)} AS _in_range"
        )
        .join(starts.hint("merge"), group)
        .withColumn("before", F.expr("before + _in_range"))
        .drop(range_id, "_in_range")
    )


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""


def _exclusive_prefix_sum_sql(value: str, order: str, by: Sequence[str]) -> str:
    frame = f"{_partition_by_clause(by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    return f"sum({value}) OVER ({frame}) - {value}"
