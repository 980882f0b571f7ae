"""Connected components: of links inside one task, and of links spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.staging import staged


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the links (a, b): each node has the smallest node of its component."""
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        if np.array_equal(labels, before):
            return labels
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node in ``links`` (a, b); nodes of a component share a root.

    Each round points every node to the neighbour that comes first in a fixed random order, then
    replaces nodes by what they point to. Components shrink by a constant factor per round, and
    a node with very many links is reduced before its rows meet. Rounds are stored in the shared
    checkpoint folder.
    """
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node"))
        points = staged(both.groupBy("a").agg(F.min(order("b")).alias("first")).select(
            F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("to")), "points")
        for end in "ab":
            links = links.join(points.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = staged(links.where("a <> b").distinct(), "links")
        if roots is None:
            roots = points.withColumnRenamed("to", "root")
        else:
            step = points.withColumnRenamed("node", "root")
            roots = staged(roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
