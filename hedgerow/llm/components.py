"""Local and distributed connected components algorithms."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from hedgerow.llm.tables import materialize


def local_components(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, using union-find.

    Edge batches are processed one at a time and are not retained in memory.
    """
    parent = np.arange(n_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparents
        return grandparents

    for left, right in edge_batches:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            roots_differ = left != right
            left, right = (
                np.minimum(left, right)[roots_differ],
                np.maximum(left, right)[roots_differ],
            )
            np.minimum.at(parent, right, left)
    return find_roots(np.arange(n_nodes))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return each non-root ``node`` with the smallest node in its component as ``root``.

    Edges point from the larger node to the smaller. Each iteration links a node's targets to the smallest one, then
    follows that node's own smallest target (pointer jumping), halving path lengths until every component is a star.
    High-degree nodes only go through partial aggregations and joins of materialized tables, where adaptive query
    execution handles skew, so no single task collects all their neighbours.
    """
    directed = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(directed.filter(col("node") != col("root")).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("best")))
        grandparents = parents.select(
            col("node").alias("best"), col("best").alias("beyond")
        )
        updated_edges = (
            edges.join(parents, "node")
            .join(grandparents, "best", "left")
            .select(
                when(col("root") == col("best"), col("node"))
                .otherwise(col("root"))
                .alias("node"),
                coalesce("beyond", "best").alias("root"),
                (coalesce("beyond", "best") != col("root")).alias("changed"),
            )
        )
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(
                bool_or("changed").alias("changed")
            )
        )
        if not edges.filter("changed").count():
            return edges.select("node", "root")
