"""Writers for the job outputs: header CSV, one ordered output per year or bucket, key-count text and curves.

Ordered outputs use range partitioning on the output key followed by a sort within each partition: every task
writes one contiguous, sorted key range, so the part files of an output read in name order are globally sorted,
and no single task has to sort a whole year or bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# CSV settings under which text keeps its outer spaces, null stays apart from the empty string, and timestamps keep their
# microseconds. Null is written as \\N; a text that looks like it gets one more backslash, which reading takes off.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def mark_text(df: DataFrame) -> DataFrame:
    """Text columns as they are written to CSV: what could be read as the null marker gets one more backslash."""
    return df.withColumns({c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1") for c in _text_columns(df)})


def unmark_text(df: DataFrame) -> DataFrame:
    """Undo :func:`mark_text` on text columns read from CSV."""
    return df.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for c in _text_columns(df)})


def _csv_writer(df: DataFrame, mode: str):
    df = mark_text(df)
    writer = df.write.mode(mode).option("header", True)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    return writer


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a header CSV written by this module, with its declared schema."""
    reader = spark.read.option("header", True).schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return unmark_text(reader.csv(path))


def _by_range(df: DataFrame, n: int | None, *keys) -> DataFrame:
    """Range-partition on ``keys``; without ``n`` adaptive execution may merge neighbouring small ranges, which
    keeps the order and avoids many tiny output files."""
    if n is not None:
        return df.repartitionByRange(n, *keys)
    return df.repartitionByRange(*keys)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", partition_by: str | None = None
) -> None:
    """Header CSV; fails when ``path`` exists unless ``mode`` says otherwise.

    ``single_file`` gathers the rows into one part file; use it only for outputs known to be small.
    ``partition_by`` writes one folder per value of that column.
    """
    if single_file:
        df = df.repartition(1)
    writer = _csv_writer(df, mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_ordered_csv(
    df: DataFrame,
    path: str,
    partition_by: str,
    order_by: Sequence[str],
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """One header CSV output per value of ``partition_by``, rows ascending by ``order_by`` within it."""
    keys = [partition_by, *order_by]
    ranged = _by_range(df, partitions, *keys).sortWithinPartitions(*keys)
    _csv_writer(ranged, mode).partitionBy(partition_by).csv(path)


def count_lines(df: DataFrame, key: str, count: str = "n") -> DataFrame:
    """The 'key<TAB>count' text of each row, in column ``value``."""
    return df.select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))


def write_counts(
    df: DataFrame, path: str, key: str, count: str = "n", partitions: int | None = None, mode: str = "errorifexists"
) -> None:
    """Key-count text output: one 'key<TAB>count' line per row, sorted by key (by bytes) across the part files."""
    ranged = _by_range(df, partitions, key).sortWithinPartitions(key)
    count_lines(ranged, key, count).write.mode(mode).text(path)


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    bucket: str = "bucket",
    count: str = "n",
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """One key-count text output per bucket, sorted by key; rows with a null bucket go to ``<path>/unrouted``."""
    routed = df.where(F.col(bucket).isNotNull())
    ranged = _by_range(routed, partitions, bucket, key).sortWithinPartitions(bucket, key)
    ranged.select(bucket, F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value")).write.mode(
        mode
    ).partitionBy(bucket).text(f"{path}/buckets")
    unrouted = df.where(F.col(bucket).isNull())
    write_counts(unrouted, f"{path}/unrouted", key, count, partitions, mode)


def write_curve(df: DataFrame, path: str, x: str = "fpr", y: str = "tpr", order: str = "point", mode: str = "errorifexists") -> None:
    """One '(x,y)' text line per curve point, in point order."""
    lines = _by_range(df, None, order).sortWithinPartitions(order).select(
        F.concat(F.lit("("), F.col(x).cast("string"), F.lit(","), F.col(y).cast("string"), F.lit(")")).alias("value")
    )
    lines.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """A Parquet table, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
