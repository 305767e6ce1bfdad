"""Connected components of a graph with 64-bit node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import settle
from starsift.operators.skew import Salting, salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node ID in its component as ``root``.

    Edges must satisfy ``high`` > ``low``. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., 2014). This converges quickly even on long chains and never
    increases the edge count. Neighbourhoods are only aggregated to their minimum, and high-degree
    nodes are salted, so no single task receives an entire large neighbourhood.
    """
    edges = settle(edges.distinct())
    while not _has_converged(edges):
        # Large-star never increases a node's count of smaller neighbours, so detect skew before it.
        edges = settle(_small_star(_large_star(edges), Salting(edges, "high")))
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's root after merging ``left`` and ``right`` with an in-memory union-find."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "low", ["high"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = salting.join(edges, min_neighbours, ["low"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_leaf").alias("leaf")
    )
    return degrees.filter("leaf AND links > 1").count() == 0
