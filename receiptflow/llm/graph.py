"""Connected components and small numpy graph helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from receiptflow.sources.tables import materialize


def local_roots(u, v, n: int):
    """For nodes 0 .. n-1 and the edges u[i] - v[i]: the smallest node of each one's component."""
    import numpy as np
    root = np.arange(n)
    while True:
        a, b = root[u], root[v]
        apart = a != b
        if not apart.any():
            return root
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        order = np.argsort(-low, kind="stable")
        root[high[order]] = low[order]  # of several writes to one place the last, smallest stays
        while (root != root[root]).any():
            root = root[root]


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b): nodes have the same label, the smallest
    node of the component, if and only if a path joins them. Each round every node takes the
    least label around it and then its label's label; tables are written between rounds."""
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "components")
    while True:
        near = (both.join(labels.withColumnRenamed("label", "_near"), F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("_near").alias("_near")))
        hooked = materialize(labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "_near").alias("label")), "components")
        over = hooked.select(F.col("node").alias("_n"), F.col("label").alias("_next"))
        jumped = materialize(hooked.join(over, F.col("label") == F.col("_n")).select(
            "node", "old", F.least("label", "_next").alias("label")), "components")
        labels = jumped.select("node", "label")
        if jumped.where("old != label").isEmpty():
            return labels
