"""Distributed connected components using local contraction (Łącki et al., 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, min_by, xxhash64

from propenso.llm.frames import salted_left_join, staged


def connected_components(edges: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Map each `node` in materialized `edges` (`node`, `other`) to its `component` representative.

    Each round merges every node into its lowest-hash neighbour, shrinking the graph by a constant
    factor. Once at most `task_links` edges remain, a single task computes their components.
    """
    return _contract_graph(edges, task_links, depth=0)


def _contract_graph(edges: DataFrame, task_links: int, depth: int) -> DataFrame:
    num_edges = edges.count()
    if num_edges <= task_links:
        return staged(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node long, component long"
            )
        )
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS node", "array(node, other) AS pair"
    )
    neighbours = endpoints.select("node", explode("pair").alias("other"))
    min_hash_node = min_by("other", xxhash64(lit(depth), "other"))
    merge_targets = staged(
        neighbours.groupBy("node").agg(min_hash_node.alias("target"))
    )

    src_mapped = salted_left_join(edges, merge_targets, "node", num_edges).selectExpr(
        "other AS node", "target AS other"
    )
    mapped_edges = salted_left_join(
        src_mapped, merge_targets, "node", num_edges
    ).filter("target != other")
    contracted_edges = mapped_edges.selectExpr(
        "least(target, other) AS node", "greatest(target, other) AS other"
    )
    components = _contract_graph(
        staged(contracted_edges.distinct()), task_links, depth + 1
    )
    assignments = salted_left_join(
        merge_targets,
        components.withColumnRenamed("node", "target"),
        "target",
        num_edges + 1,
    )
    return staged(
        assignments.selectExpr("node", "coalesce(component, target) AS component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
