"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node with a link to another one.

    ``links`` has two long columns. In each round every node hands its smallest neighbour to all its neighbours, until
    each component is a star around its smallest node; the rounds needed grow with the logarithm of the longest chain.
    A node with very many links is only ever the key of a minimum and of a join, both of which Spark can split.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        handed = both.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        own = least.select("node", F.col("least").alias("component"))
        edges = stored(handed.unionByName(own).where("node > component").distinct(), "links")


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most n links that connect the same ones of 0 ... n - 1 as all the pairs (a, b) do."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(n))
    return linked, label[linked]
