"""Results that must not depend on the session's time zone, on rerun state, on CSV, or on where features are centred."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from brisa.plans import model_queries, route_queries, upsert, weather_jobs
from brisa.sources.tables import WEATHER_SCHEMA
from brisa.streaming import weather_streams


def weather_rows(spark, rows):
    """Made-up station records: defaults, with the given columns changed."""
    plain = {f.name: 0 if f.dataType.typeName() == "integer" else 1.0 for f in WEATHER_SCHEMA}
    plain |= {"STNCDE": 100001, "YEARMODA": 20141102, "src_year": 2014, "FRSHTT": "010000", "ingested_at": dt.datetime(2015, 1, 1)}
    return spark.createDataFrame([tuple((plain | r)[f.name] for f in WEATHER_SCHEMA) for r in rows], WEATHER_SCHEMA)


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_days_are_utc_days(spark, sf_small, new_york):
    found = {tuple(r) for r in route_queries.daily_route_volume(spark, sf_small).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {tuple(r) for r in route_queries.daily_route_volume(spark, sf_small).collect()}


def test_both_records_of_the_repeated_autumn_hour_are_ingested(spark, tmp_path, new_york):
    first = dt.datetime(2014, 11, 2, 5, 30, tzinfo=dt.timezone.utc)
    rows = weather_rows(spark, [{"ingested_at": first}, {"ingested_at": first}])
    later = rows.limit(1).withColumn("ingested_at", F.timestamp_seconds(F.unix_seconds("ingested_at") + 3600))
    rows.unionByName(later).write.parquet(f"{tmp_path}/weather_raw.parquet")
    assert weather_streams.weather_stream_ingest(spark, str(tmp_path), f"{tmp_path}/out").count() == 2


def test_flag_text_stays_exact(spark, tmp_path):
    texts = [" 10000", "01 ", "", None, "\\N"]
    weather_rows(spark, [{"FRSHTT": t, "TEMP": 101.0} for t in texts]).write.parquet(f"{tmp_path}/weather_raw.parquet")
    found = [r.FRSHTT for r in weather_jobs.hot_days_job(spark, str(tmp_path), f"{tmp_path}/out").collect()]
    assert sorted(found, key=str) == sorted(texts, key=str)
    assert any(line.value.endswith("01 ") for line in spark.read.text(f"{tmp_path}/out").collect())


def test_a_correction_in_a_merged_file_reaches_the_table(spark, tmp_path):
    rows, table = weather_rows(spark, [{"TEMP": 1.0}, {"YEARMODA": 20141103}]), f"{tmp_path}/table"
    upsert.upsert_files(spark, rows, table)
    upsert.upsert_files(spark, rows, table)
    assert len(upsert.committed(spark, table)) == 1
    more = rows.unionByName(weather_rows(spark, [{"TEMP": 7.0, "ingested_at": dt.datetime(2016, 1, 1)}]))
    found = {r.YEARMODA: r.TEMP for r in upsert.upsert_files(spark, more, table).collect()}
    assert found == {20141102: 7.0, 20141103: 1.0}


def test_clusters_keep_rows_without_a_rain_flag(spark, odd):
    raw = weather_jobs.weather_clean_job(spark, odd)
    profile = model_queries.kmeans_cluster_profile(spark, odd).agg(F.sum("rows")).first()[0]
    used = model_queries.models.KMEANS_FEATURES
    complete = raw.where("split = 'train'").dropna(subset=used)
    assert profile == complete.count() > complete.where("R is not null").count()


def test_csv_keeps_texts_that_look_like_the_null_marker(spark):
    from brisa.session import fresh_dir
    from brisa.sources.sinks import read_csv_output, write_csv

    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "", None, "\\n", " \\N", 'a"b\\N', "x,\\N"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    path = fresh_dir(spark, "csv-markers")
    write_csv(rows, path)
    assert [r.text for r in sorted(read_csv_output(spark, path, rows.schema).collect())] == texts
