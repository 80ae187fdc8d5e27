"""Connected components: inside a task with numpy, and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loko.session import written


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` linked by ``a[i] - b[i]``, the smallest node reachable."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        while not np.array_equal(jump := new[new], new):
            new = jump
        if np.array_equal(new, root):
            return root
        root = new


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node.

    ``links`` has the long columns ``a`` and ``b``. In each step a node takes
    the smallest root among its own and its neighbours', the old root learns
    of it too, and roots are followed one jump further, so the number of steps
    grows with the logarithm of the longest path. Minima are taken with
    partial aggregation, so a node with very many links is no single task's
    burden. Each step's roots are written to the shared folder.
    """
    both = written(
        links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct(), "links"
    )
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).select(F.col("a").alias("node"), "root")
        seen = near.union(roots.select("node", "root")).groupBy("node").agg(F.min("root").alias("low"))
        offers = (
            roots.join(seen, "node")
            .select(F.explode(F.array(
                F.struct(F.col("node").alias("node"), F.col("low").alias("low")),
                F.struct(F.col("root").alias("node"), F.col("low").alias("low")),
            )).alias("offer"))
            .groupBy("offer.node").agg(F.min("offer.low").alias("low"))
        )
        hop = offers.select(F.col("node").alias("low"), F.col("low").alias("next"))
        moved = written(
            offers.join(hop, "low")
            .join(roots, "node")
            .select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("changed")),
            "roots",
        )
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots
