"""Intermediate tables in the shared work folder, and the size of what tasks hand to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.session import fresh_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 4 MB instead of 64 MB, unless the session has its own setting.

    Spark and each Python worker hold a batch more than once. The setting stays, as frames are computed later.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def stored(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The rows then survive lost executors, are computed once however often they are used, and the planner knows their
    size, so it broadcasts them only if they are small. What was shuffled for them is removed at once.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, f"llm-{name}")
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before) if before else spark.conf.unset(FREE_SHUFFLES)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called so."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
