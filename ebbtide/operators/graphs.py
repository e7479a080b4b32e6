"""Graph algorithms implemented as iterative joins, for graphs of any size and depth.

Edges are DataFrames with ``source`` and ``target`` columns holding ids from ``assign_node_ids``.
One *step* sends a message along every edge and aggregates the messages by target, so the neighbours
of a high-degree node are never collected in one place. Several steps form a *pass*, whose result is
checkpointed: this truncates the lineage, and losing an executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns, text
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.inspection import fits_broadcast
from ebbtide.operators.skew import (
    find_hot_keys,
    join_lookup,
    aggregate_by_key,
    salted_lookup,
    with_salt,
)
from ebbtide.sources.scratch import pin, checkpoint_and_count

STEPS_PER_PASS = 5
# Most key graphs are shallower than this, so they avoid the extra join for pointer doubling.
STEPS_BEFORE_DOUBLING = 15


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign every row a ``node`` id, which is much cheaper to join and compare than a name.

    Hashing a 64-bit integer is a bijection, so the ids stay unique. It also randomises their order,
    so no input ordering is a worst case for minimum-id propagation.
    """
    return pin(nodes.selectExpr("xxhash64(monotonically_increasing_id()) AS node", "*"))


class _SaltedGraph:
    """Checkpointed edges for message passing. Edges from hub nodes are salted to reduce skew."""

    def __init__(self, edges: DataFrame) -> None:
        self.edges = pin(edges)
        self._hubs = (
            None
            if fits_broadcast(self.edges)
            else find_hot_keys(self.edges, ["source"])
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Join the values of each ``node`` to its outgoing edges."""
        values = values.withColumnRenamed("node", "source")
        if self._hubs is None:
            return self.edges.join(values, "source")
        return salted_lookup(
            with_salt(self.edges), values, ["source"], self._hubs, "inner"
        )

    def step(self, values: DataFrame, **agg_exprs: str) -> DataFrame:
        """Send values along the edges and aggregate them by the receiving ``node``."""
        aggregated = aggregate_by_key(
            self.send(values), ["target"], *aliased_columns(**agg_exprs)
        )
        return aggregated.withColumnRenamed("target", "node")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Give each endpoint exactly one self-loop, so that it keeps its own value across a step."""
    loops = edges.selectExpr("explode(array(source, target)) AS source").distinct()
    loops = loops.selectExpr("source", "source AS target")
    return edges.filter("source <> target").unionByName(loops, allowMissingColumns=True)


def _get_self_loop_nodes(edges: DataFrame, *columns: str) -> DataFrame:
    return edges.filter("source = target").selectExpr("source AS node", *columns)


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each endpoint's ``label`` to the edges as ``source_label`` and ``target_label``."""
    for endpoint in ("source", "target"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = join_lookup(edges, endpoint_labels, [endpoint], "inner")
    return edges


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, max_depth: int, separator: str = " -> "
) -> DataFrame:
    """Return the ``depth`` and ``path`` of each ``node`` within ``max_depth`` hops of a start node.

    ``start_nodes`` has ``node`` and ``name`` columns, and ``edges`` must include the target's
    ``name``. A path lists the names along a shortest route, with ties broken lexicographically.
    The search is breadth-first: each step expands only the nodes discovered by the previous one.
    """
    graph = _SaltedGraph(edges)
    levels = [start_nodes.selectExpr("node", "0 AS depth", "name AS path")]
    for depth in range(1, max_depth + 1):
        reached = graph.step(levels[-1], path=f"min(path || {text(separator)} || name)")
        frontier, frontier_size = checkpoint_and_count(
            reached.join(union_by_name(levels), "node", "left_anti")
        )
        if not frontier_size:
            break
        levels.append(frontier.selectExpr("node", f"{depth} AS depth", "path"))
    return union_by_name(levels)


def _select_chain_edges(graph: _SaltedGraph) -> DataFrame:
    """Select one incoming edge per node, from the parent most likely to continue a chain.

    Prefer a non-root parent with the fewest children: shortcuts through a hub would all converge,
    leaving any chain among its children to be traversed one edge at a time.
    """
    endpoints = graph.edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    degree_aggs = aliased_columns(
        is_root="bool_and(leaves)", children="count_if(leaves)"
    )
    best_parent_sql = "min(struct(is_root, children, source)).source"
    return graph.step(
        aggregate_by_key(endpoints, ["node"], *degree_aggs), source=best_parent_sql
    ).toDF("target", "source")


def propagate_min_value(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``seeds`` and every reachable ``node``, with the minimum ``value`` reaching each.

    Nodes may be of any orderable type. Each pass starts only from the values updated by the
    previous one. Deep graphs also use pointer doubling: each node has a shortcut to an ancestor,
    twice as distant on every pass, so a chain or tree takes O(log depth) passes. When a node has
    several parents, the one chosen affects only the number of passes.
    """
    graph, steps = _SaltedGraph(edges), 0
    min_values = updated = pin(seeds)
    shortcuts = _select_chain_edges(graph)
    while True:
        messages = [graph.step(updated, value="min(value)")]
        for _ in range(STEPS_PER_PASS - 1):
            messages.append(graph.step(messages[-1], value="min(value)"))
        if (steps := steps + STEPS_PER_PASS) > STEPS_BEFORE_DOUBLING:
            ancestors = shortcuts.selectExpr("target AS source", "source AS ancestor")
            doubled = join_lookup(shortcuts, ancestors, ["source"], "inner")
            shortcut_graph = _SaltedGraph(
                doubled.selectExpr("target", "ancestor AS source")
            )
            messages.append(shortcut_graph.step(min_values, value="min(value)"))
            shortcuts = shortcut_graph.edges
        merged = pin(
            min_values.selectExpr("*", "value AS was")
            .unionByName(union_by_name(messages), allowMissingColumns=True)
            .groupBy("node")
            .agg(*aliased_columns(value="min(value)", was="min(was)"))
        )
        min_values = merged.drop("was")
        updated = merged.filter("value IS DISTINCT FROM was").drop("was")
        if updated.isEmpty():
            return min_values


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the ``length``, in nodes, of the longest path ending at each ``node`` with an edge.

    The length is null for nodes reachable from a cycle. Self-loops are ignored.
    """
    graph = _SaltedGraph(_with_self_loops(edges))
    chains = _get_self_loop_nodes(graph.edges, "1L AS length", "source AS origin")
    steps = 0
    candidate_length = "length + IF(source = target, 0, 1)"
    while True:
        for _ in range(STEPS_PER_PASS):
            chains = graph.step(
                chains,
                length=f"max({candidate_length})",
                origin=f"max_by(origin, {candidate_length})",
                was="max(IF(source = target, length, NULL))",
            )
        chains = pin(chains)
        steps = steps + STEPS_PER_PASS
        node_count, frontier_size, min_growing_length = chains.selectExpr(
            "count(*)",
            f"count_if(length = {steps})",
            "min(was) FILTER (WHERE length > was)",
        ).first()
        # Lengths up to the step count are final and contiguous, so if none equals the step count,
        # all greater lengths come from a cycle. So does any length greater than the node count.
        if (
            not frontier_size
            or min_growing_length is None
            or min_growing_length > node_count
        ):
            max_length = node_count if frontier_size else steps
            return chains.selectExpr(
                "node", f"INT(IF(length > {max_length}, NULL, length)) AS length"
            )
        if steps >= STEPS_BEFORE_DOUBLING:
            chains = _extend_chains_by_doubling(chains, limit=node_count + 1)


def _extend_chains_by_doubling(chains: DataFrame, limit: int) -> DataFrame:
    """Extend each chain with the one ending at its origin, so deep graphs need few passes."""
    prefixes = chains.selectExpr("node AS origin", "length AS lead", "origin AS first")
    return join_lookup(chains, prefixes, ["origin"]).selectExpr(
        "node",
        f"greatest(least(lead + length - 1, {limit}), length) AS length",
        "first AS origin",
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (``forward`` true), its reverse (false) and endpoint self-loops (null)."""
    stack_args = "source, target, true, target, source, false, source, source, NULL, target, target, NULL"
    non_loop_edges = edges.filter("source <> target")
    return non_loop_edges.selectExpr(
        f"stack(4, {stack_args}) AS (source, target, forward)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` linked to another with a representative node of its ``component``.

    Each pass merges every node into the smallest nearby node and continues on the contracted
    graph. That graph shrinks geometrically, so even long chains need few passes.
    """
    label_maps = []
    while True:
        graph = _SaltedGraph(_to_bidirectional_edges(edges).drop("forward").distinct())
        if label_maps and graph.edges.isEmpty():
            break
        labels = _get_self_loop_nodes(graph.edges, "source AS label")
        for _ in range(STEPS_PER_PASS):
            labels = graph.step(labels, label="min(label)")
        label_maps.append(pin(labels))
        edges = _with_endpoint_labels(
            graph.edges.filter("source < target"), label_maps[-1]
        ).selectExpr("source_label AS source", "target_label AS target")

    components = label_maps.pop().selectExpr("node", "label AS component")
    for label_map in reversed(label_maps):
        joined = join_lookup(
            label_map, components.withColumnRenamed("node", "label"), ["label"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components


def _bidirectional_search_step(
    graph: _SaltedGraph, nodes: DataFrame | None = None
) -> DataFrame:
    """Run one pass of forward and backward search over edges from ``_to_bidirectional_edges``.

    ``above`` is the smallest node known to reach a node, and ``below`` the smallest it reaches.
    ``fed`` and ``feeds`` indicate whether a walk as long as the search so far ends or starts at the
    node, respectively; both stay true on a cycle. ``changed`` indicates whether the last step still
    found a smaller node.
    """
    if nodes is None:
        initial_state = (
            "source AS above",
            "source AS below",
            "true AS fed",
            "true AS feeds",
        )
        nodes = _get_self_loop_nodes(graph.edges, *initial_state)
    min_ancestor = "min(IF(forward IS NOT FALSE, above, NULL))"
    min_descendant = "min(IF(forward IS NOT TRUE, below, NULL))"
    previous = "min(IF(source = target, {}, NULL))".format
    for _ in range(STEPS_PER_PASS):
        nodes = graph.step(
            nodes,
            above=min_ancestor,
            below=min_descendant,
            fed="bool_or(forward IS TRUE AND fed)",
            feeds="bool_or(forward IS FALSE AND feeds)",
            changed=f"{min_ancestor} < {previous('above')} OR {min_descendant} < {previous('below')}",
        )
    return pin(nodes)


def _apply_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Replace each node's ``above`` and ``below`` with those of the nodes they point to.

    This updates whole segments of a long cycle at once, so it takes O(log length) passes.
    """
    snapshot = nodes
    for pointer in ("above", "below"):
        joined = join_lookup(
            nodes,
            snapshot.selectExpr(f"node AS {pointer}", f"{pointer} AS further"),
            [pointer],
        )
        nodes = joined.drop(pointer).withColumnRenamed("further", pointer)
    return nodes


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its strongly connected ``component``.

    Every node on a cycle of two or more nodes is included; others may appear as singletons.

    An initial pass trims nodes that clearly lie on no cycle. Each remaining node then finds its
    smallest ancestor and smallest descendant. If they are the same node, it belongs to that node's
    component. Otherwise the pair still separates components, so only edges between nodes with equal
    pairs are carried into the next iteration.
    """

    def build_subgraph(graph: _SaltedGraph, labels: DataFrame) -> _SaltedGraph:
        same_label_edges = _with_endpoint_labels(
            graph.edges.filter("forward"), labels
        ).filter("source_label = target_label")
        return _SaltedGraph(_to_bidirectional_edges(same_label_edges).distinct())

    graph = _SaltedGraph(_to_bidirectional_edges(edges).distinct())
    components = [_get_self_loop_nodes(graph.edges, "source AS component").limit(0)]
    candidates = _bidirectional_search_step(graph).filter("fed AND feeds")
    graph = build_subgraph(graph, candidates.selectExpr("node", "0 AS label"))
    while not graph.edges.isEmpty():
        nodes = _bidirectional_search_step(graph)
        while not nodes.filter("changed").isEmpty():
            nodes = _bidirectional_search_step(graph, _apply_pointer_jumping(nodes))
        nodes = nodes.filter("fed AND feeds")
        components.append(
            nodes.filter("above = below").selectExpr("node", "above AS component")
        )
        unassigned = nodes.filter("above <> below").selectExpr(
            "node", "array(above, below) AS label"
        )
        graph = build_subgraph(graph, unassigned)
    return union_by_name(components)
