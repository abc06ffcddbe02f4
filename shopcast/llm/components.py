"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import cut


def local_roots(n: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """The smallest node each of ``n`` nodes is linked with; ``roots`` holds what is known already."""
    roots = np.arange(n) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; equal roots mean connected nodes.

    Each pass merges every node into its smallest neighbour and renames the edges, until no
    edge is left. Node numbers should be in no order that follows the links (hashes are not):
    then each pass at least halves long chains on average. No edges give no rows.
    """
    edges = cut(edges.select("a", "b").filter("a <> b").distinct())
    names = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        step = cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                   .select("node", F.least("node", "low").alias("next")))
        if names is None:
            names = step.select("node", F.col("next").alias("root"))
        else:
            known = step.select(F.col("node").alias("root"), "next")
            names = cut(names.join(known, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        edges = cut(edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
                    .join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
                    .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return names if names is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
