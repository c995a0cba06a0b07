"""k-means on rows with an array of numbers, run until no row changes its cluster.

Each pass is one aggregate over the rows; only the k centres travel through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 9  # distances that agree to so many decimals count as equal, so rounding can't keep a row moving


def squared_distance(point: Column, centre: Sequence[float]) -> Column:
    other = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(point, other, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)


def nearest(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """struct<distance, cluster> of the nearest centre; the lowest number of those equally near."""
    return F.array_min(
        F.array(*[F.struct(F.round(squared_distance(point, c), DIGITS).alias("distance"), F.lit(k).alias("cluster")) for k, c in enumerate(centres)])
    )


def settled_clusters(rows: DataFrame, point: str, key: str, k: int) -> DataFrame:
    """``rows`` with ``cluster`` (0 to k - 1): each row is in the cluster whose mean is nearest to it.

    ``point`` is an array<double> without nulls, ``key`` a column that orders the rows. There are k clusters if at least
    k points differ, otherwise one per different point. The start is the point farthest from the overall mean, then again
    and again the point farthest from all centres so far, so the result is the same on every run. A cluster that loses its
    last row starts anew at the row farthest from its centre. ``rows`` are read once per pass: pass a stored or persisted
    frame.
    """
    size = rows.select(F.size(point)).first()
    if size is None:
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    means = [F.avg(F.get(point, F.lit(i))) for i in range(size[0])]
    centres = [list(rows.agg(*means).first())]
    farthest = F.max_by(F.struct(F.col(point).alias("point"), F.col("near.distance").alias("distance")), F.struct("near.distance", key))

    def outlier(among: list) -> tuple[float, list[float]]:
        found = rows.select(point, key, nearest(F.col(point), among).alias("near")).agg(farthest).first()[0]
        return found.distance, list(found.point)

    centres = [outlier(centres)[1]]
    while len(centres) < k:
        distance, point_of = outlier(centres)
        if not distance:
            break
        centres.append(point_of)
    moved, last = 1, None
    while moved:
        now = nearest(F.col(point), centres)["cluster"]
        before = nearest(F.col(point), last)["cluster"] if last else F.lit(-1)
        seen = rows.select(point, now.alias("cluster"), (now != before).cast("int").alias("moved"))
        found = {r.cluster: r for r in seen.groupBy("cluster").agg(F.sum("moved").alias("moved"), F.array(*means).alias("mean")).collect()}
        moved = sum(r.moved for r in found.values())
        empty = [c for c in range(len(centres)) if c not in found]
        if moved or empty:
            last, centres = centres, [found[c].mean if c in found else centres[c] for c in range(len(centres))]
        for cluster in empty:
            centres[cluster] = outlier([c for i, c in enumerate(centres) if i not in empty[empty.index(cluster) :]])[1]
            moved = 1
    return rows.withColumn("cluster", nearest(F.col(point), centres)["cluster"])
