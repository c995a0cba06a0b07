"""Stream sources and exactly-once batch sinks shared by the streaming jobs.

Structured Streaming logs a batch's offsets before running it and replays the same batch id with the same rows after
a failure. Sinks write each micro-batch into a fresh attempt folder and then create a commit marker for the batch id
(see :mod:`brisa.sources.commits`); a replay of a committed batch writes nothing, and an attempt that failed before
its marker is never read. No row is lost or written twice, and nothing is deleted. The checkpoint keeps offsets and
operator state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from brisa.sources import commits


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``; the file stream source needs a glob when the table is a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file or folder read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def write_batch(df: DataFrame, root: str, batch_id: int, part: str = "data") -> None:
    """Write one micro-batch exactly once under ``root``."""
    write_batch_parts({part: df}, root, batch_id)


def write_batch_parts(parts: dict[str, DataFrame], root: str, batch_id: int) -> None:
    """Write several outputs of one micro-batch, committed together under one marker."""
    if not parts:
        return
    spark = next(iter(parts.values())).sparkSession
    key = str(batch_id)
    if commits.is_committed(spark, root, key):
        return
    attempt = commits.new_attempt()
    for part, df in parts.items():
        df.write.parquet(commits.part_path(root, part, key, attempt))
    commits.commit(spark, root, key, attempt)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, part: str = "data") -> DataFrame:
    """All committed micro-batches of ``part`` under ``root``."""
    paths = commits.committed_paths(spark, root, part)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_to_end(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now through ``on_batch`` and stop; a later call resumes from the checkpoint."""
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
