"""Connected components by iterative randomized graph contraction.

In each iteration, every task finds the connected components of its partition and labels each with
a representative node. A node whose edges span several partitions gets several labels, and the edges
between those labels form a smaller graph for the next iteration. Representatives are chosen by a
hash that is reseeded every iteration, so a constant fraction of the nodes is expected to be removed
each time, regardless of the graph's diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.layout import compute_task_count
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize

MIN_EDGES_PER_TASK = 5_000
# Bounds memory use: each task loads its edges into a Python worker, one per executor core.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``component``, identified by a member node.

    ``edges`` must have the long columns ``source`` and ``target``.
    """
    mappings = []
    edges = materialize(edges.select("source", "target"))
    while num_edges := edges.count():
        # Range partitioning on both endpoints co-locates a node's edges but splits high-degree nodes.
        num_tasks = compute_task_count(
            edges.sparkSession, 2 * num_edges, MIN_EDGES_PER_TASK, edges_per_task
        )
        local_labels = (
            edges.union(edges.select("target", "source"))
            .repartitionByRange(num_tasks, "source", "target")
            .mapInArrow(
                partial(_label_local_components, seed=len(mappings)),
                "node long, name long",
            )
        )
        min_label = F.min("name").over(Window.partitionBy("node"))
        labels = materialize(local_labels.withColumn("component", min_label).distinct())
        is_min = F.col("name") == F.col("component")
        mappings.append(labels.where(is_min).drop("name"))
        edges = (
            labels.where(~is_min)
            .select("name", "component")
            .toDF("source", "target")
            .distinct()
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        merged = LookupTable(
            components.toDF("component", "merged"), ["component"]
        ).join(mapping, "left")
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
        components = materialize(components)
    return components


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest-hash node of its local component."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    endpoints = np.concatenate([table["source"].to_numpy(), table["target"].to_numpy()])
    codes, nodes = pd.factorize(endpoints)
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    ranks = np.empty_like(hash_order)
    ranks[hash_order] = np.arange(len(nodes))
    nodes, (left, right) = nodes[hash_order], np.split(ranks[codes], 2)

    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    yield pa.record_batch({"node": nodes, "name": nodes[root]})
