"""Connected components of a document graph, each labelled with its minimum id.

Each task contracts its local edges into star graphs. Repartitioning by node then co-locates stars
that share a node, and pointer jumping halves the length of any remaining chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbtide.functions.expressions import aliased_columns
from ebbtide.llm.batches import Columns, map_partitions
from ebbtide.operators.skew import join_lookup
from ebbtide.sources.scratch import pin

LINKS_PER_TASK = 1_000_000


def _label_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_batches = [np.stack([batch["node"], batch["label"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    labels = nodes[parents]
    yield {"node": nodes[nodes != labels], "label": labels[nodes != labels]}


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return map_partitions(edges, _label_local_components, "node long, label long")


def _is_settled(edges: DataFrame) -> bool:
    """Check for convergence to disjoint stars: no node has two labels, and no label has its own."""
    endpoints = edges.selectExpr("stack(2, node, true, label, false) AS (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        *aliased_columns(is_node="bool_or(is_node)", links="count(*)")
    )
    return not degrees.filter("is_node AND links > 1").count()


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component_id`` of every ``doc_id`` that is connected to a smaller id.

    ``edges`` has two id columns and is read twice. The partition count scales with the edge count.
    A task emits at most one edge per node, so even high-degree nodes cause little skew.
    """
    num_partitions = max(ceil(edges.count() / links_per_task), 1)
    edges = pin(
        _contract_partitions(edges.toDF("node", "label").repartition(num_partitions))
    )
    while not _is_settled(edges):
        parents = (
            edges.groupBy("node")
            .agg(*aliased_columns(further="min(label)"))
            .toDF("label", "further")
        )
        relabelled = join_lookup(edges, parents, ["label"]).selectExpr(
            "node", "coalesce(further, label) AS label"
        )
        edges = pin(
            _contract_partitions(relabelled.repartition(num_partitions, "node"))
        )
    return edges.toDF("doc_id", "component_id")
