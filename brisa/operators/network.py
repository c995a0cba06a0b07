"""Operators on a weighted directed graph held as a table of edges: the rank of nodes, and connections over one stop.

Edges have the columns ``source``, ``target`` and ``weight``, one row per pair. Nodes and edges stay in Spark tables of any
size; only sums over all of them reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.session import fresh_dir

DAMPING = 0.85
STEPS = 4  # steps of the rank computation between two looks at how close it is
PAIRS_PER_PART = 2_000_000  # connections over one node that a task makes before the node is split


def _written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared work folder and read back, so later steps don't compute it again."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def node_ranks(edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6) -> DataFrame:
    """``node, rank``: the share of time a walker spends at each node.

    With probability ``damping`` the walker follows an edge, chosen by weight, and otherwise jumps to any node; from a node
    without edges that lead away it always jumps. Ranks are positive and sum to 1, each within ``tolerance`` of the exact
    solution in relative terms. Edges need a positive weight; an empty table gives no nodes.

    The jumps out of dead ends only scale all ranks alike. So x = 1 + damping * (inflow of x) is solved, where dead ends
    pass nothing on, and divided by its sum at the end. Between groups of steps x is scaled so that what is missing to the
    solution sums to 0; the slowest part of the error is gone with that.
    """
    out = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = edges.join(out, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share"), F.lit(0).alias("own"))
    nodes = edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    # One more row leads from each node to itself. It carries the node's last value along and gives every node an inflow.
    own = nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))
    shares = _written(shares.unionByName(own), "edge-shares")
    x = shares.where("own = 1").select(F.col("source").alias("node"), F.lit(1.0).alias("x"))
    n = x.count()
    while n:
        for _ in range(STEPS):
            moved = shares.join(x.select(F.col("node").alias("source"), "x"), "source").groupBy(F.col("target").alias("node"))
            step = moved.agg(F.sum(F.col("own") * F.col("x")).alias("last"), (damping * F.sum(F.col("share") * F.col("x"))).alias("inflow"))
            x = step.select("node", (1 + F.col("inflow")).alias("x"))
        step = _written(step, "node-ranks")
        last, inflow = step.agg(F.sum("last"), F.sum("inflow")).first()
        scale = n / (last - inflow)
        x = step.select("node", (1 + F.col("inflow") * scale).alias("x"))
        # Every exact value is 1 or more, so the sum of what is missing bounds the relative error of each.
        missing = step.agg(F.sum(F.abs((F.col("last") - F.col("inflow")) * scale - 1))).first()[0]
        if missing * damping / (1 - damping) <= tolerance * 0.5:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def one_stop_pairs(edges: DataFrame, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Pairs of different nodes without an edge of their own that are connected over one other node.

    Returns ``source``, ``target``, ``stops`` (how many nodes connect them), ``stop`` (the one whose weaker edge weighs most;
    ties go to the smaller name), ``first_weight`` and ``second_weight`` (its two edges). Direction counts.

    A node with many edges in and out gives the product of both. Its incoming edges are dealt to as many parts as that
    takes, each of which gets all its outgoing edges, so no task has to make all connections over one hub.
    """
    edges = edges.where("source <> target")
    into = edges.groupBy(F.col("target").alias("stop")).agg(F.count("*").alias("n_in"))
    away = edges.groupBy(F.col("source").alias("stop")).agg(F.count("*").alias("n_out"))
    parts = into.join(away, "stop").select("stop", F.ceil(F.col("n_in") * F.col("n_out") / pairs_per_part).alias("parts"))
    first = edges.withColumnsRenamed({"target": "stop", "weight": "first_weight"}).join(parts, "stop")
    first = first.withColumn("part", F.pmod(F.xxhash64("source"), F.col("parts"))).drop("parts")
    second = edges.withColumnsRenamed({"source": "stop", "weight": "second_weight"}).join(parts, "stop")
    second = second.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    over = first.join(second, ["stop", "part"]).where("source <> target")
    weaker = F.least("first_weight", "second_weight")
    best = F.min(F.struct((-weaker).alias("order"), "stop", "first_weight", "second_weight"))
    found = over.groupBy("source", "target").agg(F.count("*").alias("stops"), best.alias("best"))
    found = found.join(edges.select("source", "target"), ["source", "target"], "left_anti")
    return found.select("source", "target", "stops", "best.stop", "best.first_weight", "best.second_weight")
