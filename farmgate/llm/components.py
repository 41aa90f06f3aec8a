"""Connected components over integer node ids, using graph contraction in bounded-size tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, min_by, nvl, pmod, xxhash64

from farmgate.llm.words import odd_multipliers, splitmix64
from farmgate.scaling.scratch import MaterializedResult, store

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, n_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedResult:
    """Return (node, component) for each endpoint of the ``n_edges`` edges (a, b).

    Each component is labelled with the id of one of its nodes. Edges are hash-partitioned on both
    endpoints, so high-degree nodes do not cause skew. Each task finds its local components, and
    each node merges into the node with the lowest random priority across its local components.
    Every iteration eliminates at least a constant fraction of the nodes.
    """
    mappings = []
    while True:
        n_tasks = max(math.ceil(n_edges / edges_per_task), 1)
        mapping = store(_merge_within_tasks(edges, n_tasks, seed=len(mappings)))
        if n_tasks == 1:
            break
        mappings.append(mapping.frame)
        edges, n_edges, *_ = store(
            edges.join(mapping.frame.toDF("a", "new_a"), "a")
            .join(mapping.frame.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
    for previous_mapping in reversed(mappings):
        resolved = previous_mapping.join(
            mapping.frame.toDF("component", "final"), "component", "left"
        )
        mapping = store(
            resolved.select("node", nvl("final", "component").alias("component"))
        )
    return mapping


def _merge_within_tasks(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    def contract(partition: pa.Table) -> pa.Table:
        endpoints = np.stack([partition["a"].to_numpy(), partition["b"].to_numpy()])
        priorities = splitmix64(
            endpoints.view(np.uint64) + odd_multipliers(1, seed)
        ).view(np.int64)
        priorities, first_idx, ranks = np.unique(
            priorities.ravel(), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_idx]
        roots = _min_component_labels(*ranks.reshape(2, -1), len(priorities))
        return pa.table(
            {"node": nodes, "component": nodes[roots], "ticket": priorities[roots]}
        )

    local_components = (
        edges.withColumn("task", pmod(xxhash64("a", "b"), lit(n_tasks)))
        .groupBy("task")
        .applyInArrow(contract, "node bigint, component bigint, ticket bigint")
    )
    if n_tasks == 1:
        return local_components.drop("ticket")
    return local_components.groupBy("node").agg(
        min_by("component", "ticket").alias("component")
    )


def _min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0..n-1 with their component's lowest node, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
