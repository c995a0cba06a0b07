"""The history of station-days against a plain version, whatever the order of the files, and states restored from it."""

import datetime

from pyspark.sql import functions as F

from brisa.operators.dedupe import KEY
from brisa.plans import history
from brisa.session import fresh_dir
from brisa.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA, read_weather
from oracle import assert_matches

T1, T2, T3, T4 = (datetime.datetime(2012, 1, d) for d in (1, 2, 3, 4))


def delivered(spark, rows):
    """Invented deliveries: (yearly file, time, TEMP) of one station-day."""
    full = [{"STNCDE": 1, "YEARMODA": 20111231, "src_year": y, "ingested_at": t, "TEMP": v} for y, t, v in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in WEATHER_COLUMNS) for r in full], WEATHER_SCHEMA)


def versions(table):
    return [(r.version, r.valid_from, r.valid_to, r.TEMP) for r in table.orderBy(*KEY, "version").collect()]


def test_history_matches_sql(spark, sf_small):
    assert_matches(history.station_day_history(spark, sf_small), history.STATION_DAY_HISTORY_SQL, sf_small)


def test_a_late_file_splits_a_version(spark):
    table = fresh_dir(spark, "test-history")
    first = delivered(spark, [(2011, T1, 5.0), (2011, T3, 5.0), (2011, T3, None), (2011, T3, 5.0)])
    assert versions(history.update_history(spark, first, table)) == [(1, T1, None, 5.0)]
    late = delivered(spark, [(2012, T2, None), (2012, T4, 7.0)])
    want = [(1, T1, T2, 5.0), (2, T2, T3, None), (3, T3, T4, 5.0), (4, T4, None, 7.0)]
    assert versions(history.update_history(spark, first.unionByName(late), table)) == want
    other = fresh_dir(spark, "test-history")
    history.update_history(spark, late, other)
    assert versions(history.update_history(spark, first, other)) == want
    at = lambda moment: [r.TEMP for r in history.station_days_at(spark, table, moment).collect()]
    assert at(T1 - datetime.timedelta(1)) == []
    assert [at(t) for t in (T1, T2, T3, T4, T4 + datetime.timedelta(9))] == [[5.0], [None], [5.0], [7.0], [7.0]]


def test_restored_state_equals_the_records_known_then(spark, sf_small):
    table = fresh_dir(spark, "test-history")
    weather = read_weather(spark, sf_small)
    history.update_history(spark, weather, table)
    moment = weather.selectExpr("timestamp_seconds(percentile(unix_seconds(ingested_at), 0.5)) AS t").first().t
    known = history.update_history(spark, weather.where(F.col("ingested_at") <= F.lit(moment)), fresh_dir(spark, "test-history"))
    known = known.where("valid_to IS NULL").select(*KEY, *history.VALUES)
    restored = history.station_days_at(spark, table, moment)
    assert restored.count() == known.count() > 0
    assert restored.exceptAll(known).isEmpty()
