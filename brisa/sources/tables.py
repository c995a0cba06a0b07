"""Declared schemas of the three raw inputs and a reader that applies them.

Reading with a declared schema avoids an inference pass and keeps filters on typed columns, so Parquet can push
them down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Daily station summaries: measurement columns in delivery order, then the flags, FRSHTT and load metadata.
WEATHER_MEASURES = ["TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP"]
WEATHER_FLAGS = ["F", "R", "S", "H", "Th", "To"]

WEATHER_SCHEMA = T.StructType(
    [T.StructField("STNCDE", T.IntegerType(), False), T.StructField("YEARMODA", T.IntegerType(), False)]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in WEATHER_FLAGS]
    + [
        T.StructField("FRSHTT", T.StringType()),
        T.StructField("src_year", T.IntegerType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("logged_at", T.TimestampType(), False),
    ]
)

TEXT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("doc_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

SCHEMAS = {"weather_raw": WEATHER_SCHEMA, "route_lines": ROUTE_SCHEMA, "text_lines": TEXT_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``base_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it has fewer input partitions than cores.

    Large inputs already arrive in many splits and are returned unchanged; a small table stored as one row group
    would otherwise run its per-row work (tokenising, regular expressions) in a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_raw")


def read_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "route_lines")


def read_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")
