"""Runs of consecutive calendar days (gaps and islands).

For the flagged days of one key sorted by date, ``date - row_number()`` is constant exactly along a run of
consecutive dates, so a run is a group of that value. The window is partitioned by the key; on current station-day
rows a station holds at most one row per day, which bounds each window partition by the length of the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(
    df: DataFrame,
    key: Sequence[str],
    date_col: str,
    flag: Column,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per maximal run of consecutive dates with ``flag`` true, per ``key``.

    ``df`` must hold at most one row per key and date. Returns ``key``, ``start_day``, ``end_day``, ``days`` and the
    ``extra`` aggregates over the run's rows.
    """
    key = list(key)
    flagged = df.where(flag)
    w = Window.partitionBy(*key).orderBy(date_col)
    island = F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))
    grouped = flagged.withColumn("_island", island).groupBy(*key, "_island")
    return grouped.agg(
        F.min(date_col).alias("start_day"),
        F.max(date_col).alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    ).drop("_island")
