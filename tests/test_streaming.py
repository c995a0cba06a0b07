"""Streaming jobs fed in several micro-batches, stopped and resumed, compared with the batch answers."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brisa.plans import route_queries, text_queries
from brisa.plans.weather_reports import current_rows
from brisa.sources.tables import read_weather
from brisa.streaming import count_streams, weather_streams
from oracle import rows


def _chunked_copy(src_dir, name, parts):
    """Copy a table into ``parts`` files in row order, under a fresh folder; return (folder, file paths)."""
    base = tempfile.mkdtemp(prefix="brisa-stream-")
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append((f"{base}/{name}.parquet/part-{i:03d}.parquet", table.slice(i * step, step)))
    return base, paths


def _release(paths, upto):
    for path, chunk in paths[:upto]:
        if not os.path.exists(path):
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(chunk, path)


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.toPandas())


@pytest.mark.parametrize("parts", [4])
def test_weather_ingest_resumes_without_loss_or_repeats(spark, odd, parts):
    base, paths = _chunked_copy(odd, "weather_raw", parts)
    out = tempfile.mkdtemp(prefix="brisa-out-")
    _release(paths, 2)
    weather_streams.weather_stream_ingest(spark, base, out, max_files_per_trigger=1)
    _release(paths, parts)
    got = weather_streams.weather_stream_ingest(spark, base, out, max_files_per_trigger=1)
    again = weather_streams.weather_stream_ingest(spark, base, out, max_files_per_trigger=1)
    from brisa.functions.weather import in_period

    want = read_weather(spark, odd).where(in_period("YEARMODA")).distinct()
    _same(got, want)
    assert again.count() == got.count()
    from brisa.sources.tables import WEATHER_SCHEMA
    from brisa.streaming.common import read_batches

    quarantined = read_batches(spark, f"{out}/batches", WEATHER_SCHEMA, "quarantine")
    assert quarantined.where(in_period("YEARMODA")).count() == 0
    bad = read_weather(spark, odd).where(~in_period("YEARMODA")).distinct().count()
    assert quarantined.count() == bad


def test_rainfall_stream_honours_corrections_across_batches(spark, odd):
    base, paths = _chunked_copy(odd, "weather_raw", 5)
    out = tempfile.mkdtemp(prefix="brisa-out-")
    _release(paths, 3)
    weather_streams.rainfall_stream_daily(spark, base, out, max_files_per_trigger=1)
    _release(paths, 5)
    got = weather_streams.rainfall_stream_daily(spark, base, out, max_files_per_trigger=2)
    cur = current_rows(read_weather(spark, odd), ["PRCP"])
    want = (
        cur.where(F.col("PRCP").isNotNull() & (F.col("PRCP") != 99.99) & (F.col("PRCP") > 0))
        .groupBy("YEARMODA")
        .agg(F.sum("PRCP").alias("total_prcp"), F.count(F.lit(1)).alias("stations"))
    )
    g = {r["YEARMODA"]: (r["total_prcp"], r["stations"]) for r in got.collect()}
    w = {r["YEARMODA"]: (r["total_prcp"], r["stations"]) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][1] == w[k][1]
        assert g[k][0] == pytest.approx(w[k][0], abs=1e-9)


def test_route_and_pair_streams_match_batch(spark, sf_small):
    base, paths = _chunked_copy(sf_small, "route_lines", 3)
    out = tempfile.mkdtemp(prefix="brisa-out-")
    _release(paths, 1)
    count_streams.route_count_stream(spark, base, out, max_files_per_trigger=1)
    _release(paths, 3)
    got = count_streams.route_count_stream(spark, base, out, max_files_per_trigger=1)
    _same(got, route_queries.route_counts(spark, sf_small))

    tbase, tpaths = _chunked_copy(sf_small, "text_lines", 3)
    tout = tempfile.mkdtemp(prefix="brisa-out-")
    _release(tpaths, 2)
    count_streams.pair_count_stream(spark, tbase, tout, max_files_per_trigger=1)
    _release(tpaths, 3)
    got = count_streams.pair_count_stream(spark, tbase, tout, max_files_per_trigger=1)
    _same(got, text_queries.pair_counts(spark, sf_small))


@pytest.mark.parametrize("order", ["ascending", "equal", "reversed"])
def test_hourly_windows_count_late_records(spark, sf_small, order):
    """Files are read by their times; whatever these say, every record counts in its own hour."""
    base, paths = _chunked_copy(sf_small, "route_lines", 6)
    out = tempfile.mkdtemp(prefix="brisa-out-")
    _release(paths, 6)
    for k, (path, _) in enumerate(paths):
        at = 1_700_000_000 + {"ascending": k, "equal": 0, "reversed": -k}[order] * 60
        os.utime(path, (at, at))
    got = count_streams.route_hourly_window_counts(spark, base, out, max_files_per_trigger=1)
    from brisa.functions.routes import departure_city

    routes = spark.read.parquet(f"{sf_small}/route_lines.parquet")
    want = (
        routes.withColumn("city", departure_city("line"))
        .where(F.col("city").isNotNull())
        .groupBy(F.date_trunc("hour", "logged_at").alias("window_start"), "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _same(got, want)
