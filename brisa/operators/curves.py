"""Exact ROC and precision-recall curves and their trapezoid areas, one point per distinct score.

Plan:

1. count positives and negatives per distinct score (a grouped aggregate with map-side partial counts);
2. range-partition the distinct scores in descending order, so partition i holds the i-th score range;
3. total each partition (one small row per partition, brought to the driver) and turn the totals into offsets;
4. run the cumulative sums inside each partition with a window and add the partition's offset.

No task ever holds more than one score range, and the offsets table has one row per partition. The trapezoid areas
need only each point's cumulative counts and its own counts, since the previous point's cumulative counts are
``cumulative - own``; no lag across partitions is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class CumulativeScores:
    """Distinct scores in descending order with cumulative counts, plus the class totals."""

    table: DataFrame  # point, score, pos, neg, tp, fp
    positives: int
    negatives: int
    points: int


def cumulative_scores(scored: DataFrame, score: str = "score", label: str = "label", ranges: int | None = None) -> CumulativeScores:
    """Cumulative true and false positives at each distinct score, highest score first.

    A row is positive when ``label`` is 1 and negative otherwise. ``ranges`` is the number of score ranges (default:
    the session's shuffle partition count).
    """
    spark = scored.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_score = scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    ranged = per_score.repartitionByRange(ranges, F.col("score").desc()).withColumn("_range", F.spark_partition_id())
    ranged = ranged.persist()
    totals = ranged.groupBy("_range").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count(F.lit(1)).alias("c")
    ).collect()
    offsets, tp0, fp0, c0 = [], 0, 0, 0
    for row in sorted(totals, key=lambda r: r["_range"]):
        offsets.append((row["_range"], tp0, fp0, c0))
        tp0, fp0, c0 = tp0 + row["p"], fp0 + row["n"], c0 + row["c"]
    schema = T.StructType(
        [
            T.StructField("_range", T.IntegerType()),
            T.StructField("_tp0", T.LongType()),
            T.StructField("_fp0", T.LongType()),
            T.StructField("_c0", T.LongType()),
        ]
    )
    # One row per score range: its size is bounded by the range count, so it is broadcast.
    offset_df = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy("_range").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    table = ranged.join(F.broadcast(offset_df), "_range").select(
        (F.col("_c0") + F.count(F.lit(1)).over(w)).cast("int").alias("point"),
        "score",
        "pos",
        "neg",
        (F.col("_tp0") + F.sum("pos").over(w)).alias("tp"),
        (F.col("_fp0") + F.sum("neg").over(w)).alias("fp"),
    )
    return CumulativeScores(table, tp0, fp0, c0)


def roc_points(cum: CumulativeScores) -> DataFrame:
    """``point, threshold, fpr, tpr``: (0,0), one point per distinct score descending, then (1,1); empty when a
    class is missing."""
    p, n = cum.positives, cum.negatives
    spark = cum.table.sparkSession
    schema = "point int, threshold double, fpr double, tpr double"
    if p == 0 or n == 0:
        return spark.createDataFrame([], schema)
    body = cum.table.select(
        "point",
        F.col("score").cast("double").alias("threshold"),
        (F.col("fp") / F.lit(float(n))).alias("fpr"),
        (F.col("tp") / F.lit(float(p))).alias("tpr"),
    )
    ends = spark.createDataFrame([(0, None, 0.0, 0.0), (cum.points + 1, None, 1.0, 1.0)], schema)
    return ends.unionByName(body)


def pr_points(cum: CumulativeScores) -> DataFrame:
    """``point, threshold, recall, precision``: one point per distinct score descending, preceded by recall 0 at the
    first point's precision; empty when there is no positive."""
    p = cum.positives
    spark = cum.table.sparkSession
    schema = "point int, threshold double, recall double, precision double"
    if p == 0:
        return spark.createDataFrame([], schema)
    body = cum.table.select(
        "point",
        F.col("score").cast("double").alias("threshold"),
        (F.col("tp") / F.lit(float(p))).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
    first = body.where(F.col("point") == 1).select(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"), "precision"
    )
    return first.unionByName(body)


def areas(cum: CumulativeScores) -> tuple[float | None, float | None]:
    """Exact (roc_auc, pr_auc) by trapezoids; roc_auc is None without both classes, pr_auc None without positives."""
    p, n = cum.positives, cum.negatives
    if p == 0:
        return (None, None)
    tp, fp, pos, neg = (F.col(c).cast("double") for c in ("tp", "fp", "pos", "neg"))
    prec = tp / (tp + fp)
    prev_total = (tp - pos) + (fp - neg)
    prev_prec = F.when(prev_total > 0, (tp - pos) / prev_total).otherwise(prec)
    row = cum.table.agg(
        F.sum(neg * (F.lit(2.0) * tp - pos)).alias("roc"),
        F.sum(pos * (prec + prev_prec)).alias("pr"),
    ).first()
    roc = None if n == 0 else row["roc"] / (2.0 * p * n)
    pr = row["pr"] / (2.0 * p)
    return (roc, pr)
