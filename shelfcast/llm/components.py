"""Connected components of arbitrary graphs, computed by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import mix64

EDGES_PER_TASK = 500_000

Materializer = Callable[[DataFrame], DataFrame]


def connected_components(
    edges_df: DataFrame,
    store: Materializer,
    edges_per_task: int = EDGES_PER_TASK,
    iteration: int = 0,
) -> DataFrame:
    """Label each `node` in the materialized edges (`node`, `other`) with its smallest reachable node, as `component`.

    Edges are partitioned round-robin, regardless of their endpoints, so high-degree nodes do not cause skew. Each
    task contracts its own partition. A node in several local components joins the one with the lowest random
    priority, and the algorithm recurses on the contracted graph. Each iteration shrinks the graph by a constant
    fraction, even for a path graph.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            local_edges = pa.Table.from_batches(batches)
            nodes, roots = find_local_components(
                local_edges["node"].to_numpy(), local_edges["other"].to_numpy()
            )
            priorities = mix64(
                mix64(nodes.view(np.uint64)) + np.uint64(iteration)
            ).view(np.int64)
            np.minimum.at(priorities, roots, priorities.copy())
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "draw": priorities[roots]}
            )

    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    local_components_df = store(
        edges_df.repartition(num_partitions).mapInArrow(
            contract_partition, "node long, root long, draw long"
        )
    )
    if num_partitions == 1:
        return local_components_df.select("node", F.col("root").alias("component"))

    node_minimums_df = local_components_df.groupBy("node").agg(
        F.min("draw").alias("draw"), F.min("root").alias("root")
    )
    group_labels_df = node_minimums_df.groupBy("draw").agg(F.min("root").alias("name"))
    node_labels_df = store(
        node_minimums_df.join(group_labels_df, "draw").select("node", "name")
    )
    contracted_edges_df = (
        local_components_df.join(node_labels_df, "node")
        .select(F.col("root").alias("node"), F.col("name").alias("other"))
        .distinct()
        .join(node_labels_df, "node")
        .where(F.col("name") != F.col("other"))
        .select(
            F.greatest("name", "other").alias("node"),
            F.least("name", "other").alias("other"),
        )
        .distinct()
    )
    components_df = connected_components(
        store(contracted_edges_df), store, edges_per_task, iteration + 1
    ).withColumnRenamed("node", "name")
    return store(
        node_labels_df.join(components_df, "name", "left").select(
            "node", F.coalesce("component", "name").alias("component")
        )
    )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the index of the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, roots
