"""Test graph algorithms on long chains, cycles and high-degree nodes."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np

from tests.compare import assert_same_rows
from tests.tables import make_df
from webvane.operators import graphs


def test_resolves_pointer_chains_and_detects_cycles(spark):
    length = 700
    pointers = [(f"c{i}", f"c{i + 1}") for i in range(length)]
    pointers += [
        ("stays", "stays"),
        ("near", "stays"),
        ("tail", "r0"),
        ("p", "q"),
        ("q", "p"),
    ]
    pointers += [(f"r{i}", f"r{(i + 1) % 3}") for i in range(3)]
    expected = [(f"c{i}", f"c{length}", length - i) for i in range(length)]
    expected += [("stays", "stays", 0), ("near", "stays", 1)]
    expected += [(node, None, None) for node in ("tail", "p", "q", "r0", "r1", "r2")]
    result_df = graphs.resolve_pointer_chains(
        make_df(spark, pointers, "node string, target string")
    )
    assert_same_rows(result_df, expected)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"c{i}" for i in range(2000)]
    star = ["hub", *(f"s{i}" for i in range(500))]
    edges = [
        *pairwise(chain),
        *(("hub", node) for node in star),
        ("lone", "lone"),
        ("c1", "c0"),
    ]
    nodes_by_component = defaultdict(set)
    actual = graphs.connected_components(
        make_df(spark, edges, "one string, other string")
    ).collect()
    for node, component in actual:
        nodes_by_component[component].add(node)
    assert len(actual) == len(chain) + len(star) + 1
    assert sorted(nodes_by_component.values(), key=len) == [
        {"lone"},
        set(star),
        set(chain),
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_page_rank_with_chunked_hubs_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", 3)
    rng, num_nodes = random.Random(4), 30
    links = [(rng.randrange(20), rng.randrange(num_nodes + 2)) for _ in range(60)]
    links += [(0, target) for target in range(num_nodes)] * 2

    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in links:
        if source != target and target < num_nodes:
            adjacency[source, target] = 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        scores = 0.2 / num_nodes + 0.8 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    nodes_df = make_df(spark, [(node,) for node in range(num_nodes)], "node int")
    result_df = graphs.page_rank(
        nodes_df, make_df(spark, links, "source int, target int"), 4, 0.8
    )
    assert_same_rows(
        result_df,
        zip(range(num_nodes), map(int, adjacency.sum(axis=0)), scores.tolist()),
    )
