"""Distributed connected components using partition-aware star operations (Kim et al., 2022).

Nodes are partitioned by id. In each iteration, a task reads the edges incident to its partition, computes their
components, and replaces each with a two-level star: every node links to the component's first node in its own
partition, and those hubs link to the component's root. A node's degree is bounded by the size of its partition plus
one edge per other partition, so even a component with a third of all nodes is spread across all tasks. The number of
iterations is logarithmic in the length of the longest path.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode, lit, pmod

from tickloom.llm.tasks import materialize_and_count, ship_library
from tickloom.llm.words import splitmix64_mix


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each connected ``node`` with its component's ``root``, given edges as long columns ``node`` and ``other``.

    Each iteration is materialized to scratch storage, so losing an executor only reruns the current iteration's tasks.
    """
    spark = edges.sparkSession
    ship_library(spark)
    star_edges, num_edges = materialize_and_count(edges.select("node", "other"))
    # An odd partition count makes the partition depend on all bits of the node id.
    num_partitions = (
        max(spark.sparkContext.defaultParallelism, 2 * num_edges // edges_per_task) | 1
    )

    def relink_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            relink_partition(
                group["node"].to_numpy(),
                group["other"].to_numpy(),
                key[0].as_py(),
                num_partitions,
            )
        )

    endpoint_partitions = array_distinct(
        array(pmod("node", lit(num_partitions)), pmod("other", lit(num_partitions)))
    )
    while True:
        exploded = star_edges.filter("node != other").select(
            "node", "other", explode(endpoint_partitions).alias("part")
        )
        grouped = exploded.repartition(num_partitions, "part").groupBy("part")
        relinked = grouped.applyInArrow(
            relink_group, "node long, other long, root long, own boolean, new boolean"
        )
        star_edges, num_changed = materialize_and_count(relinked, "new")
        if not num_changed:
            return star_edges.filter("own").select("node", "root")


def relink_partition(
    src: np.ndarray, dst: np.ndarray, partition_id: int, num_partitions: int
) -> dict[str, np.ndarray]:
    """Run one iteration on a partition, returning each node's new neighbour (``other``) and its local ``root``.

    ``new`` flags that the output edges differ from the input. Once no partition sets it, every component is a single
    two-level star, and the row from a node's own partition (flagged by ``own``) holds its global root.
    """
    endpoints = np.concatenate([src, dst])
    # Order nodes by hash so that a chain of ascending ids contracts as fast as any other.
    _, first_indices, inverse = np.unique(
        splitmix64_mix(endpoints), return_index=True, return_inverse=True
    )
    nodes, (lower, upper) = endpoints[first_indices], np.sort(
        inverse.reshape(2, -1), axis=0
    )
    roots = np.arange(len(nodes))
    union_edges(roots, lower, upper)

    _, hubs, star_ids = np.unique(
        roots * num_partitions + nodes % num_partitions,
        return_index=True,
        return_inverse=True,
    )
    targets = hubs[star_ids]
    targets[hubs] = roots[hubs]
    changed = np.full(len(nodes), (targets[upper] != lower).any())
    return {
        "node": nodes,
        "other": nodes[targets],
        "root": nodes[roots],
        "own": nodes % num_partitions == partition_id,
        "new": changed,
    }


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into the union-find array ``roots``, which maps each index to its component's lowest."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
