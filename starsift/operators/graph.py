"""Traversals of the category graph, a possibly cyclic ``parent_url`` to ``child_url`` edge list.

Traversals have no depth limit. Each iterates a join until convergence and checkpoints its state to
shared storage, so losing an executor costs at most one iteration. Joins on high-degree nodes are
salted to mitigate skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import Salting, salted_join
from starsift.session import AppendOnlyTable, checkpoint, materialize, run_concurrently

# Number of hops between checkpoints.
_HOPS_PER_PASS = 4

# Maximum cost of a multi-hop expansion, as a multiple of the single-hop cost.
_MAX_STRIDE_COST = 16

# Subgraphs with at most this many edges are processed in a single task.
_MAX_FRAGMENT_LINKS = 50_000


def category_closure(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``url`` reachable from the seed URLs, including the seeds, with its ``depth``.

    Any other columns in ``seeds`` identify independent traversals; otherwise all seeds share one.
    Depth is the shortest distance from any seed of the traversal. Each iteration expands the
    frontier by up to three hops and appends only unvisited URLs.
    """
    distinct_edges, visited = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            edges.selectExpr("parent_url AS url", "child_url").distinct()
        ),
        lambda: AppendOnlyTable(seeds.distinct().withColumn("depth", F.lit(0))),
    )
    salting = Salting(distinct_edges, "url")
    num_hops = _max_hops_without_dedup(distinct_edges, salting)
    frontier, frontier_depth = visited.read(), 0
    while not frontier.isEmpty():
        candidates = _expand_frontier(frontier, distinct_edges, salting, num_hops)
        min_depths = candidates.groupBy(*seeds.columns).agg(
            F.min("depth").alias("depth")
        )
        new_nodes = visited.add(
            min_depths.join(visited.read(), seeds.columns, "left_anti")
        )
        frontier_depth += num_hops
        frontier = new_nodes.filter(f"depth = {frontier_depth}")
    return visited.read()


def descendants(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``ancestor_url``, ``descendant_url`` and ``distance``.

    Self-pairs are excluded. Each iteration extends the longest known paths with other known paths,
    which doubles the distance covered in a tree, and appends only new pairs.
    """
    pair_cols = ["ancestor_url", "descendant_url"]
    closure = AppendOnlyTable(
        edges.selectExpr("parent_url AS ancestor_url", "child_url AS descendant_url")
        .filter("ancestor_url != descendant_url")
        .distinct()
        .withColumn("distance", F.lit(1))
    )
    max_distance = 1
    while True:
        known_paths = closure.read()
        prefixes = known_paths.filter(f"distance = {max_distance}")
        prefixes = prefixes.selectExpr("ancestor_url", "descendant_url AS via")
        suffixes = known_paths.withColumnRenamed("ancestor_url", "via")
        num_hops = _choose_hop_count(prefixes, suffixes)
        if not num_hops:
            return known_paths
        extended_paths = (
            salted_join(
                suffixes.filter(f"distance <= {num_hops}"),
                prefixes,
                "via",
                ["descendant_url"],
            )
            .filter("ancestor_url != descendant_url")
            .selectExpr(
                "ancestor_url",
                "descendant_url",
                f"distance + {max_distance} AS distance",
            )
        )
        shortest_paths = extended_paths.groupBy(*pair_cols).agg(
            F.min("distance").alias("distance")
        )
        closure.add(shortest_paths.join(known_paths, pair_cols, "left_anti"))
        max_distance += num_hops


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return every ``url`` on a cycle, with the minimum URL and size of its component.

    A transitive closure would be quadratic in a large strongly connected component (SCC), so each
    URL tracks only the minimum pseudo-random label among its ancestors and among its descendants.
    Edges whose endpoints have different labels cannot be on a cycle, and removing them splits the
    graph into subgraphs. A subgraph whose two labels match is a single SCC, regardless of size. Of
    the rest, small subgraphs are processed in one task each and large ones are split again. Seeds
    that cause a label collision are skipped.
    """
    remaining_edges = materialize(edges.select("parent_url", "child_url").distinct())
    member_dfs = []
    for seed in count():
        endpoints = _edge_endpoints(remaining_edges, seed)
        if endpoints.selectExpr("count(DISTINCT node) < count(DISTINCT url)").first()[
            0
        ]:
            continue
        salting = Salting(endpoints, "node")
        subgraphs = _partition_edges_by_label(
            endpoints, _compute_min_labels(endpoints, salting), salting
        )
        resolved_df = subgraphs.filter("above = below")
        unresolved_df = subgraphs.filter("above != below")
        is_small = F.col("links") <= _MAX_FRAGMENT_LINKS
        small_subgraphs = unresolved_df.filter(is_small).groupBy("fragment")
        member_dfs += [
            resolved_df.selectExpr(
                "parent_url AS url", "concat('label ', above) AS pivot"
            ),
            small_subgraphs.applyInArrow(
                _find_cyclic_components, "url string, pivot string"
            ),
        ]
        remaining_edges = unresolved_df.filter(~is_small).select(
            "parent_url", "child_url"
        )
        if remaining_edges.isEmpty():
            break

    members = materialize(reduce(DataFrame.union, member_dfs).distinct())
    components = members.groupBy("pivot").agg(
        F.min("url").alias("group_url"), F.count("*").alias("group_size")
    )
    return salted_join(members, components, "pivot", ["url"]).drop("pivot")


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, salting: Salting, num_hops: int
) -> DataFrame:
    """Return every ``url`` reached within ``num_hops`` hops of the frontier, with its ``depth``."""
    paths = frontier.selectExpr("*", "CAST(array() AS array<string>) AS _path")
    for _ in range(num_hops):
        # Terminated paths keep their last URL as the join key; null keys would skew one partition.
        paths = salting.join(edges, paths, ["child_url"], "right").selectExpr(
            "* EXCEPT (url, child_url, _path)",
            "coalesce(child_url, url) AS url",
            "array_append(_path, child_url) AS _path",
        )
    return (
        paths.selectExpr("* EXCEPT (url, _path)", "posexplode(_path) AS (_hop, url)")
        .filter("url IS NOT NULL")
        .withColumn("depth", F.expr("depth + _hop + 1"))
    )


def _max_hops_without_dedup(edges: DataFrame, salting: Salting) -> int:
    """Return how many hops (1 to 3) can be expanded before paths must be deduplicated by URL.

    A tree has no more paths of a given length than it has edges, but path counts grow quickly in a
    dense graph. Paths are counted from the degrees of each edge's endpoints, without building them.
    """
    in_degrees = edges.groupBy(F.col("child_url").alias("url")).agg(
        F.count("*").alias("parents")
    )
    out_degrees = edges.groupBy(F.col("url").alias("child_url")).agg(
        F.count("*").alias("children")
    )
    degrees = salting.join(edges, in_degrees, ["child_url"], "left")
    degrees = Salting(edges, "child_url").join(degrees, out_degrees, ["url"], "left")
    path_counts = degrees.selectExpr(
        "count(*)", "sum(double(children))", "sum(double(parents) * children)"
    ).first()
    cumulative_counts = list(accumulate(num_paths or 0 for num_paths in path_counts))
    return sum(
        total <= _MAX_STRIDE_COST * cumulative_counts[0] for total in cumulative_counts
    )


def _propagate_min_value(
    state: DataFrame, steps: DataFrame, salting: Salting
) -> DataFrame:
    """Propagate the minimum ``value`` from ``node`` to ``target`` until convergence.

    Every node needs a self-loop in ``steps`` to carry its own value forward. This way each hop's
    plan references the state only once, so hops can be chained. The two directions, distinguished
    by ``down``, propagate independently.
    """
    min_value = F.min("value").alias("least")
    previous_value = F.expr("min(value) FILTER (WHERE node = target) AS own")
    state_exprs = [
        "down",
        "target AS node",
        "least AS value",
        "least IS DISTINCT FROM own AS changed",
    ]
    state = state.withColumn("changed", F.lit(True))
    while True:
        for _ in range(_HOPS_PER_PASS):
            state = (
                salting.join(steps, state, ["target"], also_on=["down"])
                .filter("changed OR node = target")
                .groupBy("down", "target")
                .agg(min_value, previous_value)
                .selectExpr(*state_exprs)
            )
        state = checkpoint(state)
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def _choose_hop_count(prefixes: DataFrame, suffixes: DataFrame) -> int:
    """Return the number of hops to extend ``prefixes`` by, or 0 if none can be extended.

    In a dense graph, long extensions would produce many duplicate pairs, so the path count is
    capped at ``_MAX_STRIDE_COST`` times that of a single hop.
    """
    path_counts = (
        suffixes.groupBy("via", "distance")
        .agg(F.count("*").alias("tails"))
        .join(prefixes.groupBy("via").agg(F.count("*").alias("heads")), "via")
        .groupBy("distance")
        .agg(F.expr("sum(double(heads) * tails)"))
        .collect()
    )
    cumulative_counts = list(
        accumulate(num_paths for _, num_paths in sorted(path_counts))
    )
    return sum(
        total <= _MAX_STRIDE_COST * cumulative_counts[0] for total in cumulative_counts
    )


def _edge_endpoints(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per edge endpoint. ``node`` is the URL hash and also serves as its label."""
    endpoints_sql = (
        "stack(2, true, parent_url, child_url, false, child_url, parent_url)"
    )
    return edges.selectExpr(
        "*", f"{endpoints_sql} AS (is_parent, url, other_url)"
    ).selectExpr(
        "*", f"xxhash64({seed}, url) AS node", f"xxhash64({seed}, other_url) AS other"
    )


def _compute_min_labels(endpoints: DataFrame, salting: Salting) -> DataFrame:
    """Compute the minimum ancestor (``above``) and descendant (``below``) label per ``node``.

    Both include the node's own label.
    """
    steps_sql = "stack(3, is_parent, other, true, node, false, node) AS (down, target)"
    steps = materialize(endpoints.selectExpr("node", steps_sql).distinct())
    initial_state = steps.filter("node = target").selectExpr(
        "down", "node", "node AS value"
    )
    return (
        _propagate_min_value(initial_state, steps, salting)
        .groupBy("node")
        .agg(
            F.expr("min(value) FILTER (WHERE down) AS above"),
            F.expr("min(value) FILTER (WHERE NOT down) AS below"),
        )
    )


def _partition_edges_by_label(
    endpoints: DataFrame, labels: DataFrame, salting: Salting
) -> DataFrame:
    """Keep edges whose endpoints have matching labels.

    Adds the subgraph ID (``fragment``) and its edge count (``links``).
    """
    internal_edges = materialize(
        salting.join(endpoints, labels, ["other"])
        .groupBy("parent_url", "child_url", "above", "below")
        .count()
        .filter("count = 2")
        .withColumn("fragment", F.xxhash64("above", "below"))
    )
    edge_counts = internal_edges.groupBy("fragment").agg(F.count("*").alias("links"))
    return materialize(
        salted_join(
            internal_edges, edge_counts, "fragment", ["parent_url", "child_url"]
        )
    )


def _find_cyclic_components(fragment: pa.Table) -> pa.Table:
    """Return URLs on cycles, each with a ``pivot`` identifying its SCC (Kosaraju's algorithm)."""
    edges = list(
        zip(fragment["parent_url"].to_pylist(), fragment["child_url"].to_pylist())
    )
    children = defaultdict(list)
    parents = defaultdict(list)
    for parent, child in edges:
        children[parent].append(child)
        parents[child].append(parent)

    visited = set()
    finish_order = [
        url for parent, _ in edges for url in _post_order(parent, children, visited)
    ]
    visited = set()
    pivots = {
        url: root
        for root in reversed(finish_order)
        for url in _post_order(root, parents, visited)
    }
    cyclic_urls = list(
        {parent for parent, child in edges if pivots[parent] == pivots[child]}
    )
    columns = {
        "url": cyclic_urls,
        "pivot": [f"url {pivots[url]}" for url in cyclic_urls],
    }
    return pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))


def _post_order(
    start: str, adjacency: Mapping[str, list[str]], visited: set[str]
) -> Iterator[str]:
    """Yield unvisited URLs reachable from ``start`` in DFS post-order, updating ``visited``."""
    stack = [(start, False)]
    while stack:
        url, is_expanded = stack.pop()
        if is_expanded:
            yield url
        elif url not in visited:
            visited.add(url)
            stack += [(url, True), *((target, False) for target in adjacency[url])]
