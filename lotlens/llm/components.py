"""Distributed connected components for graphs that are too large for one machine.

Each iteration attaches every node to its smallest neighbor, performs one pointer-jumping step, and rewires the
other edges to the parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components").
A path of n nodes converges in about log2(n) iterations, and the number of edges never grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotlens.llm.joins import salted_join
from lotlens.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (the smallest reachable node), given edges with endpoints `a` and `b`.

    The smallest node of each component is omitted from the result.
    """
    while True:
        oriented_edges_df = edges_df.where("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        distinct_edges_df = materialize(oriented_edges_df.distinct())
        nodes_df = materialize(_summarize_nodes(distinct_edges_df))
        unconverged_sql = "lower_links > 0 AND degree > 1"
        total_degree, unconverged_count = nodes_df.selectExpr(
            "sum(degree)", f"count_if({unconverged_sql})"
        ).first()
        if not unconverged_count:
            return distinct_edges_df.selectExpr("high AS node", "low AS component")
        for endpoint in ("high", "low"):
            parents_df = nodes_df.selectExpr(
                f"node AS {endpoint}", f"parent AS {endpoint}_parent", "degree"
            )
            distinct_edges_df = salted_join(
                distinct_edges_df, parents_df, endpoint, "degree", total_degree
            ).drop("degree")
        edges_df = distinct_edges_df.selectExpr(
            "if(low = high_parent, high, high_parent) AS a", "low_parent AS b"
        )


def _summarize_nodes(edges_df: DataFrame) -> DataFrame:
    """Compute each node's `parent` (the minimum of itself and its neighbors) and edge counts."""
    return (
        edges_df.selectExpr("explode(array(high, low)) AS node", "low")
        .groupBy("node")
        .agg(
            expr("min(low) AS parent"),
            expr("count(*) AS degree"),
            expr("count_if(low < node) AS lower_links"),
        )
    )


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of `range(num_nodes)` over the `src`-`dst` edges, within one task."""
    root = np.arange(num_nodes)
    while not np.array_equal(src_root := root[src], dst_root := root[dst]):
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root
