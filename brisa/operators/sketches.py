"""Approximate distinct counts that stay cheap when the target error is small.

A single HyperLogLog sketch with a 0.5% standard error holds 2^16 registers, and every task of a global aggregate
builds and ships one. Splitting the items by hash into ``buckets`` disjoint groups and summing a small sketch per
group gives the same error (the bucket errors are independent, so the relative error shrinks by sqrt(buckets))
while each sketch stays small and the merges of different buckets run on different reducers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of each per-bucket sketch.
BUCKET_RSD = 0.04


def buckets_for(rsd: float, bucket_rsd: float = BUCKET_RSD) -> int:
    """Number of hash buckets whose summed estimates reach relative standard error ``rsd``."""
    return max(1, math.ceil((bucket_rsd / rsd) ** 2))


def approx_distinct(
    df: DataFrame,
    item: str | Column,
    by: Sequence[str] = (),
    rsd: float = 0.005,
    alias: str = "distinct",
    total: str | None = None,
) -> DataFrame:
    """Estimated number of distinct ``item`` values per ``by`` group (null items are not counted).

    With ``total`` set, the exact number of non-null items per group is returned in that column too, from the same
    aggregate (the buckets split the items without overlap).
    """
    item = F.col(item) if isinstance(item, str) else item
    n = buckets_for(rsd)
    keyed = df.select(*by, item.alias("_item")).where(F.col("_item").isNotNull())
    keyed = keyed.withColumn("_bucket", F.pmod(F.xxhash64("_item"), F.lit(n)))
    per_bucket = keyed.groupBy(*by, "_bucket").agg(
        F.approx_count_distinct("_item", BUCKET_RSD).alias("_est"), F.count(F.lit(1)).alias("_n")
    )
    grouped = per_bucket.groupBy(*by) if by else per_bucket
    aggs = [F.sum("_est").cast("bigint").alias(alias)]
    if total:
        aggs.append(F.sum("_n").cast("bigint").alias(total))
    return grouped.agg(*aggs)
