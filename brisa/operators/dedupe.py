"""Deduplication of weather records: exact repeats and latest-record-wins per station and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.functions.weather import period_date

KEY = ("STNCDE", "YEARMODA")


def drop_repeats(df: DataFrame) -> DataFrame:
    """One copy of each distinct full row; null equals null.

    ``distinct`` aggregates on every column, so repeats collapse in a map-side partial aggregate before the shuffle.
    """
    return df.distinct()


def latest_per_key(
    df: DataFrame,
    key: Sequence[str] = KEY,
    order: str = "ingested_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """For each key, the row with the greatest ``order`` value, carrying ``columns``.

    The rows are compared as struct(order, *columns), so a tie on ``order`` is settled by the other values and the
    pick is the same on every run. ``max`` of a struct is a partial aggregate: each task keeps one row per key
    before the shuffle, whatever the skew of the key's rows.
    """
    key = list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in key]
    carried = [order] + [c for c in columns if c != order and c not in key]
    latest = df.groupBy(*key).agg(F.max(F.struct(*carried)).alias("_latest"))
    out = [c for c in df.columns if c in key or c in carried]
    return latest.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in out])


def current_rows(weather: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current record of each station-day.

    Keeps rows whose YEARMODA is a real date from 2009-01-01 to 2018-12-31 and, for each (STNCDE, YEARMODA), the row
    with the greatest ``ingested_at``. Adds ``obs_date``, the date YEARMODA denotes. Pass ``columns`` to carry only
    what a query needs, so the scan reads no other column.
    """
    valid = weather.where(period_date("YEARMODA").isNotNull())
    cur = latest_per_key(valid, KEY, "ingested_at", columns)
    return cur.withColumn("obs_date", period_date("YEARMODA"))


def latest_values(weather: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``STNCDE``, ``YEARMODA``, ``obs_date`` and, column by column, the value loaded last for the station-day.

    Where several rows were loaded at the same moment, each column takes its largest value, and is null only if all are.
    Only real dates from 2009-01-01 to 2018-12-31 count.
    """
    picks = [F.max(F.struct("ingested_at", c)).getField(c).alias(c) for c in columns]
    rows = weather.where(period_date("YEARMODA").isNotNull()).groupBy(*KEY).agg(*picks)
    return rows.select(*KEY, period_date("YEARMODA").alias("obs_date"), *columns)
