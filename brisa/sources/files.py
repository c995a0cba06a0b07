"""File readers: text lines, header CSV (all strings or typed) and yearly files from a path template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in column ``value``."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """A header CSV. Without ``schema`` every column is a string unless ``infer`` asks for an inference pass.

    Prefer a declared ``schema`` on large inputs: inference reads the data once more. ``options`` are passed to the
    CSV reader (e.g. a null marker).
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_years(
    spark: SparkSession,
    template: str,
    first: int,
    last: int,
    schema: T.StructType | str | None = None,
    fmt: str = "csv",
    options: dict | None = None,
    years: list[int] | None = None,
) -> DataFrame:
    """Stack one file per year from ``template`` (e.g. ``'s3://bucket/{year}.csv'``), bounds inclusive.

    Each year is a lazy scan tagged with ``src_year``; the union is by name and keeps repeated rows. Any URI Spark
    can read passes through unchanged. ``years`` restricts the scan to the listed years inside the bounds.
    """
    wanted = [y for y in (years if years is not None else range(first, last + 1)) if first <= y <= last]
    frames = []
    for year in wanted:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", True)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        frames.append(reader.format(fmt).load(template.format(year=year)).withColumn("src_year", F.lit(year)))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
