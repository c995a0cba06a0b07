"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.
BROADCAST_ROW_LIMIT = 100_000

# Rows that one broadcast block holds on average.
BLOCK_ROWS = 2_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Materialise a side that is expected to be small and tell whether it fits under ``limit`` rows.

    The side is persisted before counting, so the count and the later join read it once. Only the first
    ``limit + 1`` rows are counted, so an unexpectedly large side costs no full count.
    """
    df = df.persist()
    fits = df.limit(limit + 1).count() <= limit
    return df, fits


def checked_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most ``limit`` rows.

    Beyond the limit the join is left to the planner (a shuffled sort-merge or hash join), so a side that grows with
    the data never ends up in every executor's memory.
    """
    small, fits = small_side(small, limit)
    return big.join(F.broadcast(small) if fits else small, on=on, how=how)


def join_totals(rows: DataFrame, totals: DataFrame, on: str, n_rows: str, share: int = 1000) -> DataFrame:
    """``rows`` joined with ``totals``, which has one row per key and says in ``n_rows`` how many of ``rows`` have that key.

    Keys with more than one in ``share`` of all rows are fewer than ``share``, so their totals are broadcast and their rows
    stay where they are; only rows of rarer keys are shuffled. ``totals`` is read several times: pass a stored frame.
    """
    limit = (totals.agg(F.sum(n_rows)).first()[0] or 0) / share
    frequent = totals.where(F.col(n_rows) > limit).drop(n_rows)
    rare = totals.where(F.col(n_rows) <= limit).drop(n_rows)
    near = rows.join(F.broadcast(frequent), on)
    far = rows.join(F.broadcast(frequent.select(on)), on, "left_anti").join(rare, on)
    return near.unionByName(far)


def broadcast_blocks(table: DataFrame, size: int = BLOCK_ROWS) -> list[DataFrame]:
    """``table`` in frames of one row, whose array ``_block`` holds about ``size`` of its rows; at least one frame.

    Rows that must be compared with all of ``table`` take the blocks one after the other, each small enough to broadcast.
    ``table`` is read several times: pass a stored frame.
    """
    n = max(1, math.ceil(table.count() / size))
    number = F.pmod(F.xxhash64(*table.columns), F.lit(n))
    return [F.broadcast(table.where(number == k).agg(F.collect_list(F.struct(*table.columns)).alias("_block"))) for k in range(n)]
