import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.operators import graph, ratings, skew
from tests import brute_force
from tests.support import create_df, sort_rows, collect_sorted_rows

EDGE_SCHEMA = "parent_url string, child_url string"
SEED_SCHEMA = "url string"


def make_cyclic_graph():
    """Build a graph with a hub, a long cycle, two chained 2-cycles, a self-loop, duplicates and random edges."""
    rng = random.Random(3)
    long_cycle = [(f"r{n}", f"r{(n + 1) % 11}") for n in range(11)]
    hub_edges = [("hub", f"n{n}") for n in range(30)] + [
        (f"n{n}", "sink") for n in range(30)
    ]
    random_edges = [
        (f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(35)
    ]
    short_cycles = [
        ("é", "z"),
        ("z", "é"),
        ("z", "y"),
        ("y", "x"),
        ("x", "y"),
        ("self", "self"),
    ]
    return [
        *long_cycle,
        *long_cycle,
        *hub_edges,
        *random_edges,
        *short_cycles,
        ("r5", "hub"),
        ("sink", "z"),
    ]


def find_cyclic_components(edges):
    urls = {url for edge in edges for url in edge}
    reachable = {
        u: brute_force.depths_from(edges, [c for p, c in edges if p == u]) for u in urls
    }
    components = {
        url: {other for other in reachable[url] if url in reachable[other]}
        for url in urls
    }
    return {url: component for url, component in components.items() if component}


@pytest.fixture(params=[10, 1000], ids=["salted", "plain"])
def edges(request, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", request.param)
    return make_cyclic_graph()


def test_closure_returns_shortest_distance_from_any_seed(spark, edges):
    seeds = ["r0", "r0", "y", "unlinked"]
    closure_df = graph.category_closure(
        create_df(spark, EDGE_SCHEMA, edges), create_df(spark, SEED_SCHEMA, zip(seeds))
    )
    assert collect_sorted_rows(closure_df) == sort_rows(
        brute_force.depths_from(edges, seeds).items()
    )


@pytest.mark.parametrize(("pages", "stride"), [(2, 3), (6, 2), (20, 1)])
def test_closure_deduplicates_after_fewer_hops_on_dense_graphs(spark, pages, stride):
    edges = [(f"p{a}", f"p{b}") for a in range(pages) for b in range(pages)]
    edges += [("top", "p0"), ("p1", "x"), ("x", "y")]
    edges_df = create_df(spark, "url string, child_url string", edges)
    assert (
        graph._max_hops_without_dedup(edges_df, skew.Salting(edges_df, "url")) == stride
    )
    closure_df = graph.category_closure(
        create_df(spark, EDGE_SCHEMA, edges), create_df(spark, SEED_SCHEMA, [("top",)])
    )
    assert collect_sorted_rows(closure_df) == sort_rows(
        brute_force.depths_from(edges, ["top"]).items()
    )


def test_descendants(spark, edges):
    expected = [
        (url, descendant, distance)
        for url in {parent for parent, _ in edges}
        for descendant, distance in brute_force.depths_from(edges, [url]).items()
        if distance
    ]
    assert collect_sorted_rows(
        graph.descendants(create_df(spark, EDGE_SCHEMA, edges))
    ) == sort_rows(expected)


def test_cycles(spark, edges, monkeypatch):
    # Force the salted run to fully split every subgraph; the unsalted run solves each within a task.
    monkeypatch.setattr(
        graph, "_MAX_FRAGMENT_LINKS", 0 if skew.ROWS_PER_SALT == 10 else 1000
    )
    expected = [
        (url, min(component), len(component))
        for url, component in find_cyclic_components(edges).items()
    ]
    assert collect_sorted_rows(
        graph.find_cycles(create_df(spark, EDGE_SCHEMA, edges))
    ) == sort_rows(expected)


@given(st.lists(st.tuples(*[st.sampled_from("abcdefgh")] * 2), min_size=1, max_size=14))
@settings(deadline=None, derandomize=True, database=None)
def test_subgraph_cyclic_components_match_brute_force(edges):
    subgraph = pa.table(list(zip(*edges)), ["parent_url", "child_url"])
    pivots = dict(collect_sorted_rows(graph._find_cyclic_components(subgraph)))
    components = {
        url: {other for other in pivots if pivots[other] == pivots[url]}
        for url in pivots
    }
    assert components == find_cyclic_components(edges)


def test_traversals_handle_empty_edge_table(spark):
    empty_df = create_df(spark, EDGE_SCHEMA, [])
    assert graph.find_cycles(empty_df).isEmpty()
    assert graph.descendants(empty_df).isEmpty()
    assert collect_sorted_rows(
        graph.category_closure(empty_df, create_df(spark, SEED_SCHEMA, [("a",)]))
    ) == [("a", 0)]


def test_rollup_does_not_double_count_within_root(spark):
    edges = [
        ("/a/c1", "/b/c2"),
        ("/a/c1", "/b/c3"),
        ("/b/c2", "/a/c1"),
        ("/a/c1", "/d/c4?x=1"),
    ]
    product_lists = [
        ("a.txt", 1, "x-p1.html"),
        ("b.txt", 1, "x-p1.html"),
        ("b.txt", 2, "y-p2.html"),
        ("b.txt", 3, "no id"),
        ("b.csv", 1, "z-p3.html"),
        ("d.txt", 1, "z-p3.html"),
    ]
    reviews = [
        ("1", 1, "bad"),
        ("1", 5, " "),
        ("1", None, "unrated"),
        ("1", 2, ""),
        ("3", 1, "x"),
    ]
    rollup_df = ratings.roll_up_category_tree(
        create_df(
            spark, "root_categories", zip(["/a/c1", "/a/c1", "/b/c3", "/none/c9"])
        ),
        create_df(spark, EDGE_SCHEMA, edges),
        create_df(spark, "product_lists", product_lists),
        create_df(spark, "product_key string, rating int, content string", reviews),
    )
    assert collect_sorted_rows(rollup_df) == [
        ("/a/c1", 4, 2, 2, 1),
        ("/b/c3", 1, 2, 2, 1),
        ("/none/c9", 1, 0, 0, 0),
    ]


def test_descendants_fall_back_to_single_hops_when_multi_hop_cost_exceeds_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_MAX_STRIDE_COST", 1)
    cycle_df = create_df(
        spark, EDGE_SCHEMA, [(str(n), str((n + 1) % 6)) for n in range(6)]
    )
    assert collect_sorted_rows(graph.descendants(cycle_df)) == [
        (str(a), str(b), (b - a) % 6) for a in range(6) for b in range(6) if a != b
    ]
