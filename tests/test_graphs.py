"""Tests comparing distributed graph algorithms with sequential reference implementations."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import pairwise
from random import Random
from statistics import median
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ebbtide.operators import graphs
from ebbtide.operators.frames import create_local_df
from tests.support import column, session_settings


def generate_edges() -> list[tuple[int, int]]:
    """Generate random edges, a long path, a long cycle and a chain of two-node cycles."""
    rng = Random(7)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    edges += pairwise(range(100, 127))
    edges += pairwise([*range(200, 217), 200])
    for start in range(300, 312, 2):
        edges += [(start, start + 1), (start + 1, start), (start + 1, start + 2)]
    edges += [(400, 400), (100, 101), (100, 126)]
    node_ids = rng.sample(range(-500, 500), 401)
    return [(node_ids[source], node_ids[target]) for source, target in edges]


EDGES = generate_edges()
NON_LOOP_EDGES = [(source, target) for source, target in EDGES if source != target]
NODES = {node for edge in NON_LOOP_EDGES for node in edge}


def find_reachable_nodes(start, edges):
    visited, frontier = set(), {start}
    while (
        frontier := {target for source, target in edges if source in frontier} - visited
    ):
        visited |= frontier
    return visited


def groups(components_df):
    members = defaultdict(set)
    for node, component in components_df.select("node", "component").collect():
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return {frozenset(nodes) for nodes in members.values() if len(nodes) > 1}


@pytest.fixture
def edges(spark):
    return create_local_df(spark, EDGES, "source long, target long")


def test_connected_components(edges):
    undirected_edges = NON_LOOP_EDGES + [edge[::-1] for edge in NON_LOOP_EDGES]
    expected = {
        frozenset(find_reachable_nodes(node, undirected_edges)) for node in NODES
    }
    assert groups(graphs.connected_components(edges)) == expected


def test_strongly_connected_components(edges):
    reachable = {node: find_reachable_nodes(node, NON_LOOP_EDGES) for node in NODES}
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in NODES
    }
    assert groups(graphs.strongly_connected_components(edges)) == components - {
        frozenset()
    }


def test_longest_path_lengths(edges):
    reachable = {node: find_reachable_nodes(node, NON_LOOP_EDGES) for node in NODES}
    reachable_from_cycle = set().union(
        *(reachable[node] for node in NODES if node in reachable[node])
    )

    @cache
    def get_longest_path_length(node):
        return 1 + max(
            (
                get_longest_path_length(source)
                for source, target in NON_LOOP_EDGES
                if target == node
            ),
            default=0,
        )

    expected = {
        node: None if node in reachable_from_cycle else get_longest_path_length(node)
        for edge in EDGES
        for node in edge
    }
    assert dict(graphs.longest_path_lengths(edges).collect()) == expected
    assert 27 in expected.values()


def test_long_paths_converge_in_few_iterations(spark, monkeypatch):
    acyclic_path = pairwise(range(500))
    path_from_cycle = [(1001, 1000), *pairwise(range(1000, 1300))]
    edges = create_local_df(
        spark, [*acyclic_path, (0, 250), *path_from_cycle], "source long, target long"
    )
    monkeypatch.setattr(graphs, "pin", Mock(wraps=graphs.pin))

    expected = {node: node + 1 for node in range(500)} | dict.fromkeys(
        range(1000, 1300)
    )
    assert dict(graphs.longest_path_lengths(edges).collect()) == expected
    assert graphs.pin.call_count < 20


def test_long_cycle_converges_in_few_iterations(spark, monkeypatch):
    cycle_nodes = Random(1).sample(range(10**6), 600)
    edges = create_local_df(
        spark, pairwise([*cycle_nodes, cycle_nodes[0]]), "source long, target long"
    )
    monkeypatch.setattr(graphs, "pin", Mock(wraps=graphs.pin))
    assert groups(graphs.strongly_connected_components(edges)) == {
        frozenset(cycle_nodes)
    }
    assert graphs.pin.call_count < 20


def test_salting_spreads_high_degree_node_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    edges = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS source", "id + 1 AS target"
    )
    with session_settings(spark, shuffle_join_conf):
        messages_df = (
            graphs._SaltedGraph(edges)
            .send(spark.range(90_000).toDF("node"))
            .checkpoint()
        )
    partition_sizes = column(
        messages_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 3 * median(
        partition_sizes
    )


def test_shortest_paths_break_ties_lexicographically(spark):
    names = {1: "S", 2: "B", 3: "B !", 4: "D", 5: "E", 6: "F", 7: "A", 8: "LONE"}
    pairs = [
        (1, 2),
        (1, 3),
        (2, 4),
        (3, 4),
        (4, 5),
        (5, 6),
        (4, 2),
        (1, 7),
        (7, 2),
        (4, 1),
    ]
    rows = [(*pair, names[pair[1]]) for pair in pairs]
    paths_df = graphs.shortest_paths(
        create_local_df(spark, rows, "source long, target long, name string"),
        create_local_df(spark, [(1, "S"), (8, "LONE")], "node long, name string"),
        max_depth=3,
    )
    assert sorted(paths_df.select("node", "depth", "path").collect()) == [
        (1, 0, "S"),
        (2, 1, "S -> B"),
        (3, 1, "S -> B !"),
        (4, 2, "S -> B ! -> D"),
        (5, 3, "S -> B ! -> D -> E"),
        (7, 1, "S -> A"),
        (8, 0, "LONE"),
    ]
