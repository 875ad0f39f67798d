"""Scalable connected components using partition-local contraction.

Each node is hashed to a home partition, and each edge is sent to the home partitions of both its
endpoints. Each task merges its local components and roots them at their smallest node. Nodes point
to a hub in their own partition and only hubs point to the root, so a large component is never
concentrated in one task. Based on Park, Park, Myaeng and Kang, "Partition aware connected component
computation" (2016).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.llm.storage import materialize

EDGES_PER_TASK = 500_000

_CONTRACTION_SCHEMA = (
    "node bigint, parent bigint, root bigint, at_home boolean, settled boolean"
)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest mapping each index to its root, and return the new roots."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    Edges are given as two bigint columns. Nodes that are their own root are omitted.
    """
    edge_cols = edges_df.columns
    parents_df = materialize(
        edges_df.select(
            F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("parent")
        )
    )
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(parents_df.count() / links_per_task))
    partition_cols = {
        f"{endpoint}_home": F.pmod(F.xxhash64(endpoint), F.lit(num_partitions))
        for endpoint in ("node", "parent")
    }

    # Alternate which endpoint's partition retains an edge, so edges are not duplicated.
    for moved_endpoint in itertools.cycle(("parent", "node")):
        partitioned_df = parents_df.select("node", "parent").withColumns(partition_cols)
        partitioned_df = partitioned_df.withColumn(
            "part", F.explode(F.array_distinct(F.array(*partition_cols)))
        )
        parents_df = materialize(
            partitioned_df.groupBy("part").applyInArrow(
                _make_contraction_fn(moved_endpoint, num_partitions),
                _CONTRACTION_SCHEMA,
            )
        )
        if parents_df.filter("NOT settled").isEmpty():
            return parents_df.filter("at_home").select("node", "root")


def _make_contraction_fn(
    moved_endpoint: str, num_partitions: int
) -> Callable[[pa.Table], pa.Table]:
    def contract(edges: pa.Table) -> pa.Table:
        def concat_endpoints(suffix: str) -> np.ndarray:
            return np.concatenate(
                [edges[endpoint + suffix].to_numpy() for endpoint in ("node", "parent")]
            )

        nodes, endpoint_idx = np.unique(concat_endpoints(""), return_inverse=True)
        partition_ids = np.empty(len(nodes), np.int64)
        partition_ids[endpoint_idx] = concat_endpoints("_home")
        child, parent = np.split(endpoint_idx, 2)
        roots = merge_components(np.arange(len(nodes)), child, parent)
        # All tasks agree once every cross-partition edge points to a root in both its partitions.
        boundary_parents = parent[partition_ids[child] != partition_ids[parent]]
        has_converged = np.array_equal(roots[boundary_parents], boundary_parents)

        is_local = partition_ids == edges["part"][0].as_py()
        output_mask = is_local.copy()
        output_mask[child if moved_endpoint == "node" else parent] = True
        output_mask[roots] = False
        output_idx = np.flatnonzero(output_mask)
        _, first_idx, group_idx = np.unique(
            roots[output_idx] * num_partitions + partition_ids[output_idx],
            return_index=True,
            return_inverse=True,
        )
        hubs = output_idx[first_idx][group_idx]
        return pa.table(
            {
                "node": nodes[output_idx],
                "parent": nodes[np.where(hubs == output_idx, roots[output_idx], hubs)],
                "root": nodes[roots[output_idx]],
                "at_home": is_local[output_idx],
                "settled": np.full(len(output_idx), has_converged),
            }
        )

    return contract
