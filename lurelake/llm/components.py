"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lurelake.llm.balance import salted_join
from lurelake.llm.scratch import Save


def connected_components(id_pairs: DataFrame, save: Save) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest id, ``root``.

    Roots have no output row, and edges with a null endpoint are ignored. The edge count never grows
    between iterations, and a path of n nodes converges in about log n iterations.
    """
    edges = save(_canonicalize_edges(id_pairs))
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = save(next(steps)(edges))
    return edges


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, computed within a single task."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _canonicalize_edges(id_pairs: DataFrame) -> DataFrame:
    edges = id_pairs.toDF("a", "b").filter("a != b")
    return edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_ids = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), count("*").alias("count")
    )
    joined = salted_join(edges, min_ids, "node", ["root"])
    return _canonicalize_edges(
        joined.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_ids = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_ids, "root", ["node"], "left")
    return _canonicalize_edges(joined.selectExpr("node", "coalesce(lowest, root)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_upper)")
    nodes = endpoints.groupBy("id").agg(
        expr("any(is_upper) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0
