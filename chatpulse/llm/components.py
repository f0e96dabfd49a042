"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it can reach.

    Returns ``node, component`` for nodes that have a link to another node.  Each round
    hangs every node's larger neighbours, then its smaller ones, under its smallest
    neighbour; trees become stars after about log(nodes) rounds.  Minima are partial
    aggregates and the joins have one small row per node, so a node with very many links
    is split by adaptive execution.  Every round is written to the shared folder.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = materialize(ordered.distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(hung.select("e.a", "e.b").where("a <> b").distinct(), "links")


def local_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest reachable index of each of ``count`` nodes linked by the pairs (a, b), within one task."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
