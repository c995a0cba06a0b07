"""Top-k rows per group.

``row_number() <= k`` over a window is planned by Spark with a group limit on both sides of the shuffle: each task
keeps at most k rows per group before exchanging, so a group holding a third of all rows still ships only k rows
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, with their 1-based position in column ``rank``.

    ``order`` should end in a unique tie-break so that the cut is the same on every run.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by one merge of at most k rows per task; the rank is
    then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w))
