"""Small relational helpers: SQL over named DataFrames, stacking tables and previews."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword DataFrame visible under its keyword name.

    Uses ``spark.sql`` with DataFrame parameters, so no temporary view outlives the call.
    """
    return spark.sql(text, **tables)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeated rows."""
    frames = list(frames)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a per-task top-n and one small merge)."""
    return df.orderBy(*order_by).limit(n)


def add_and_keep(df: DataFrame, added: Mapping[str, Column], keep: Callable[[Column], Column]) -> DataFrame:
    """Add computed columns and keep the rows where ``keep(row)`` holds, in one generator step.

    ``row`` is a struct of the input and added columns. Catalyst pushes ordinary filters below the projections and
    aggregates that compute their columns, where an expensive expression (a regular expression, say) would run
    again, and on every input row rather than, e.g., once per distinct key. A generator over a zero-or-one element
    array computes the columns once and keeps the filter where it is written.
    """
    carried = list(df.columns)
    row = F.struct(*[F.col(c) for c in carried], *[expr.alias(name) for name, expr in added.items()])
    return df.select(F.inline(F.filter(F.array(row), keep)))
