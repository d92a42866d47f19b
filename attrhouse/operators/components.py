"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes pseudo-randomly and merges every node into the lowest-ranked node it
is known to be connected to. Using direct neighbours alone would shrink the graph by a constant
factor, so even a long chain needs only O(log n) iterations. Traversing all edges within each batch
avoids the many final iterations in which the graph is too small to justify a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node id) and ``size`` for each non-isolated node.

    ``edges_df`` has two bigint columns; edges are treated as undirected.
    """
    pairs_df = edges_df.toDF("node", "other").where("node != other")
    graph_df = materialize(pairs_df.union(pairs_df.select("other", "node")).distinct())
    leader_mappings: list[DataFrame] = []
    while not graph_df.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(graph_df, seed=len(leader_mappings)))
        )
        graph_df = materialize(_contract_edges(graph_df, leader_mappings[-1]))

    # Resolving the mappings in reverse limits each join to the graph's size at that iteration.
    roots_df = (leader_mappings.pop() if leader_mappings else graph_df).toDF(
        "node", "root"
    )
    for leaders_df in reversed(leader_mappings):
        joined_df = salted_join(leaders_df.toDF("follower", "node"), roots_df, ["node"])
        roots_df = materialize(
            joined_df.selectExpr("follower AS node", "coalesce(root, node) AS root")
        )
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots_df, components_df, ["root"], "inner").select(
        "node", "component", "size"
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it is merged into."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = batch.to_tensor().to_numpy().reshape(-1, 2)
            ranked_nodes, indices = np.unique(endpoints, axis=0, return_inverse=True)
            edges = indices.reshape(-1, 2)
            parent = np.arange(len(ranked_nodes))
            while np.ptp(edge_roots := parent[edges], axis=1).any():
                np.minimum.at(parent, edge_roots.max(axis=1), edge_roots.min(axis=1))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            ranks, nodes = ranked_nodes.T
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
            )

    ranked_edges_df = edges_df.selectExpr(
        f"xxhash64({seed}, node)", "node", f"xxhash64({seed}, other)", "other"
    )
    candidates_df = ranked_edges_df.mapInArrow(
        find_batch_leaders, "node BIGINT, leader BIGINT, rank BIGINT"
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Return the edges between leaders. Each pass relabels one endpoint and reverses the edge."""
    hot_keys = HotKeys(edges_df, ["node"])
    for _ in range(2):
        joined_df = salted_join(edges_df, leaders_df, ["node"], "inner", hot=hot_keys)
        edges_df = joined_df.selectExpr("other AS node", "leader AS other")
    return edges_df.where("node != other").distinct()
