"""Graph traversal and connected components in a logarithmic number of join passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from farmgate.scaling.scratch import materialize, store


def traverse_chains(start_nodes: DataFrame, successors: DataFrame) -> DataFrame:
    """Return one (start, node, hop) row for every node reachable from each start node.

    ``start_nodes`` must have distinct ``start`` values, and ``successors`` at most one ``target``
    per ``node``. A chain ends at a node with no successor or when it closes a cycle.
    Pointer jumping doubles the stride in each pass, so a chain of n nodes takes log2(n) passes.
    """
    paths = start_nodes.select("start", col("start").alias("node"), lit(0).alias("hop"))
    completed_paths, stride = [], 1
    while True:
        successors = materialize(successors)
        next_hops = paths.join(successors, "node").select(
            "start", col("target").alias("node"), (col("hop") + stride).alias("hop")
        )
        stride *= 2
        is_frontier = col("hop") == stride - 1
        visited = store(
            paths.unionByName(next_hops)
            .groupBy("start", "node")
            .agg(F.min("hop").alias("hop")),
            n_open=count_if(is_frontier),
        )
        if not visited.metrics["n_open"]:
            return reduce(DataFrame.unionByName, completed_paths, visited.frame)
        active_starts = visited.frame.where(is_frontier).select("start")
        completed_paths.append(visited.frame.join(active_starts, "start", "left_anti"))
        paths = visited.frame.join(active_starts, "start", "left_semi")
        successors = (
            successors.withColumnRenamed("target", "halfway")
            .join(successors.withColumnRenamed("node", "halfway"), "halfway")
            .drop("halfway")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list (``a``, ``b``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighbourhood with the lowest hash, removing a constant fraction of the nodes per pass.
    Nodes that only have self-loops are excluded.
    """
    mappings = []
    while (remaining := store(edges.where(col("a") != col("b")).distinct())).n_rows:
        mapping = materialize(
            _merge_with_neighbours(remaining.frame, seed=len(mappings))
        )
        mappings.append(mapping)
        edges = (
            remaining.frame.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
        )
    labels = remaining.frame.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _merge_with_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_sort_key("a"), build_sort_key("b")).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("component"))
    )
