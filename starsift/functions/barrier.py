"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def add_pushdown_barrier(df: DataFrame, *col_names: str) -> DataFrame:
    """Block predicate pushdown so later filters reuse ``col_names`` instead of recomputing them.

    Pushing a filter below a projection inlines a column's expression at every reference. Passing
    the columns through a generator prevents this, as filters on them cannot be pushed below it.
    """
    columns = ", ".join(f"`{name}`" for name in col_names)
    return df.selectExpr(f"* EXCEPT ({columns})", f"inline(array(struct({columns})))")
