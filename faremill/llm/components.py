"""Connected components: distributed via iterative joins, or in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from faremill.llm.skew import lookup_join
from faremill.sources.scratch import Workspace


def find_connected_components(workspace: Workspace, edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    Each edge points from a ``node`` to a smaller ``parent``. In each iteration, a node keeps only
    the edge to its smallest parent, redirects it to that parent's smallest parent (pointer
    jumping), and reassigns its other edges to its parents. Path lengths halve with each iteration,
    and no single task has to hold all of a node's edges.
    """
    previous_df = None
    while True:
        min_parents_df = workspace.store(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents_df = min_parents_df.selectExpr("node AS parent", "least AS above")
        joined_df = lookup_join(edges_df, min_parents_df, "node", "parent")
        joined_df = lookup_join(joined_df, grandparents_df, "parent", "node", "left")
        is_min_parent = col("parent") == col("least")
        endpoints = when(is_min_parent, col("node")).otherwise(col("least")), coalesce(
            "above", "parent"
        )
        edges_df, has_changed = workspace.store_measured(
            joined_df.groupBy(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
            ).agg(F.max(~is_min_parent | col("above").isNotNull()).alias("moved")),
            F.max("moved"),
        )
        workspace.release(
            min_parents_df, *([] if previous_df is None else [previous_df])
        )
        previous_df = edges_df
        edges_df = edges_df.filter("node <> parent").drop("moved")
        if not has_changed:
            return edges_df


def find_local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(size)`` with the smallest node in its connected component."""
    parents = np.arange(size)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents
