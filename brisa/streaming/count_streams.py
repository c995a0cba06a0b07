"""Streaming counts: identical route lines, adjacent text pairs and hourly departures per city.

The line and pair jobs run a streaming aggregation in update mode: every micro-batch emits the keys whose count changed, with
the new count, and appends them to ``<out>/changes``. Counts only grow, so the current count of a key is the largest
one written for it. State and offsets live in ``<out>/checkpoint``; calling a job again with the same ``out_dir``
resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.functions.routes import bucket_of, departure_city
from brisa.functions.text import adjacent_pairs, tokens
from brisa.operators.relational import add_and_keep
from brisa.session import fresh_dir
from brisa.sources.tables import ROUTE_SCHEMA, TEXT_SCHEMA, table_path
from brisa.streaming.common import read_batches, read_stream, run_to_end, write_batch


def _run_counts(counts: DataFrame, out_dir: str) -> None:
    run_to_end(counts, lambda b, i: write_batch(b, f"{out_dir}/changes", i), f"{out_dir}/checkpoint", output_mode="update")


def _latest(changes: DataFrame, key: list[str]) -> DataFrame:
    return changes.groupBy(*key).agg(F.max("n").alias("n"))


def route_count_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of identical raw route lines, with the routing city and bucket of each."""
    out_dir = out_dir or fresh_dir(spark, "route_stream")
    stream = read_stream(spark, table_path(base_dir, "route_lines"), ROUTE_SCHEMA, max_files_per_trigger)
    _run_counts(stream.groupBy("line").agg(F.count(F.lit(1)).alias("n")), out_dir)
    schema = T.StructType([T.StructField("line", T.StringType()), T.StructField("n", T.LongType())])
    counts = _latest(read_batches(spark, f"{out_dir}/changes", schema), ["line"]).withColumn("city", departure_city("line"))
    return counts.select("line", "city", bucket_of("city").alias("bucket"), "n")


def pair_count_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of adjacent token pairs over a stream of text lines."""
    out_dir = out_dir or fresh_dir(spark, "pair_stream")
    stream = read_stream(spark, table_path(base_dir, "text_lines"), TEXT_SCHEMA, max_files_per_trigger)
    pairs = stream.select(tokens("value").alias("_t")).select(F.explode(adjacent_pairs("_t")).alias("pair"))
    _run_counts(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), out_dir)
    schema = T.StructType([T.StructField("pair", T.StringType()), T.StructField("n", T.LongType())])
    return _latest(read_batches(spark, f"{out_dir}/changes", schema), ["pair"])


def route_hourly_window_counts(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route records per routing city and hour of ``logged_at`` (UTC), however late they arrive.

    Each micro-batch counts its own records by hour and city and appends these partial counts exactly once; reading adds
    them up. The counts kept are those tables, not stream state, so no hour is ever closed: files may come in any order,
    and a record days behind the newest one still counts in its own hour.
    """
    out_dir = out_dir or fresh_dir(spark, "route_hourly")
    stream = read_stream(spark, table_path(base_dir, "route_lines"), ROUTE_SCHEMA, max_files_per_trigger)
    with_city = add_and_keep(stream, {"city": departure_city("line")}, lambda r: r["city"].isNotNull())
    hours = with_city.select(F.window("logged_at", "1 hour")["start"].alias("window_start"), "city")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("window_start", "city").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/hours", batch_id)

    run_to_end(hours, sink, f"{out_dir}/checkpoint")
    parts = read_batches(spark, f"{out_dir}/hours", "window_start timestamp, city string, n bigint")
    return parts.groupBy("window_start", "city").agg(F.sum("n").alias("n"))


def _sql() -> tuple[str, str, str]:
    from brisa.plans.route_queries import CITY_SQL, ROUTE_COUNTS_SQL
    from brisa.plans.text_queries import PAIR_COUNTS_SQL

    hourly = (
        "SELECT date_trunc('hour', logged_at) AS window_start, city, count(*) AS n FROM (SELECT logged_at, "
        + CITY_SQL
        + " AS city FROM route_lines) WHERE city IS NOT NULL GROUP BY 1, 2"
    )
    return ROUTE_COUNTS_SQL, PAIR_COUNTS_SQL, hourly


ROUTE_COUNT_STREAM_SQL, PAIR_COUNT_STREAM_SQL, ROUTE_HOURLY_WINDOW_COUNTS_SQL = _sql()
