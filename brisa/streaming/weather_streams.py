"""Streaming weather jobs: exactly-once ingestion without repeats, and daily rainfall that honours corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS, in_period
from brisa.session import fresh_dir
from brisa.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA, table_path
from brisa.streaming.common import read_batches, read_stream, run_to_end, write_batch, write_batch_parts

def weather_stream_ingest(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest weather records as a stream: each distinct record once, invalid dates to a quarantine sink.

    Repeats are dropped by a stateful de-duplication on the whole record. No watermark bounds that state: the
    yearly files overlap in load time, so no lateness bound holds for a repeat. Each micro-batch writes its valid
    records and its records without a real date in 2009-2018 (the quarantine) under ``<out>/batches``, committed
    together; progress and state live in ``<out>/checkpoint``, and calling the job again with the same ``out_dir``
    resumes where it stopped.
    """
    out_dir = out_dir or fresh_dir(spark, "weather_stream")
    stream = read_stream(spark, table_path(base_dir, "weather_raw"), WEATHER_SCHEMA, max_files_per_trigger)
    distinct = stream.dropDuplicates(WEATHER_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("_valid", in_period("YEARMODA")).persist()
        parts = {
            "valid": marked.where("_valid").drop("_valid"),
            "quarantine": marked.where("NOT _valid").drop("_valid"),
        }
        write_batch_parts(parts, f"{out_dir}/batches", batch_id)
        marked.unpersist()

    run_to_end(distinct, sink, f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/batches", WEATHER_SCHEMA, "valid")


# --- daily rainfall with corrections -------------------------------------------------------------------------------

LATEST_SCHEMA = "STNCDE int, YEARMODA int, best struct<ts: bigint, prcp: double>"


def rainfall_stream_daily(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily precipitation totals maintained from a stream, where a later-loaded record of a station-day replaces
    the earlier one (a 99.99 code replaced by a measurement included).

    The stream keeps the latest record of each station-day (of two loaded at once, the larger PRCP; null is lowest) and
    appends those that a micro-batch changed to ``<out>/latest``. Reading folds them to one record per station-day again
    and adds these up by day. A day is listed while at least one station contributes to it.
    """
    out_dir = out_dir or fresh_dir(spark, "rainfall_stream")
    stream = read_stream(spark, table_path(base_dir, "weather_raw"), WEATHER_SCHEMA, max_files_per_trigger)
    loaded = F.struct(F.unix_micros("ingested_at").alias("ts"), F.col("PRCP").alias("prcp"))
    latest = stream.where(in_period("YEARMODA")).groupBy("STNCDE", "YEARMODA").agg(F.max(loaded).alias("best"))
    run_to_end(latest, lambda b, i: write_batch(b, f"{out_dir}/latest", i), f"{out_dir}/checkpoint", output_mode="update")
    return daily_totals(read_batches(spark, f"{out_dir}/latest", LATEST_SCHEMA))


def daily_totals(latest: DataFrame) -> DataFrame:
    """Fold station-day records into ``YEARMODA, total_prcp, stations``."""
    current = latest.groupBy("STNCDE", "YEARMODA").agg(F.max("best").alias("best")).select("YEARMODA", "best.prcp")
    wet = current.where((F.col("prcp") > 0) & (F.col("prcp") != SENTINELS["PRCP"]))
    return wet.groupBy("YEARMODA").agg(F.sum("prcp").alias("total_prcp"), F.count(F.lit(1)).alias("stations"))


def _sql() -> tuple[str, str]:
    from brisa.plans.weather_jobs import _VALID_DATE_SQL
    from brisa.plans.weather_reports import CURRENT_ROWS_SQL

    ingest = "SELECT DISTINCT * FROM weather_raw WHERE " + _VALID_DATE_SQL
    rain = CURRENT_ROWS_SQL + (
        " SELECT YEARMODA, sum(PRCP) AS total_prcp, count(*) AS stations FROM cur"
        " WHERE PRCP IS NOT NULL AND PRCP <> 99.99 AND PRCP > 0 GROUP BY YEARMODA"
    )
    return ingest, rain


WEATHER_STREAM_INGEST_SQL, RAINFALL_STREAM_DAILY_SQL = _sql()
