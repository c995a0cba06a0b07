"""The forecast one day ahead and the scoring of arriving records."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS
from brisa.operators import curves
from brisa.plans import rain_forecasts
from brisa.sources.tables import read_weather
from brisa.streaming import rain_scoring


def altered(source, change):
    """A copy of the weather table with ``change`` applied to it."""
    folder = tempfile.mkdtemp(prefix="brisa-weather-")
    pq.write_table(change(pq.read_table(f"{source}/weather_raw.parquet")), f"{folder}/weather_raw.parquet")
    return folder


def test_forecast_beats_the_rain_share(spark, sf_mid):
    rows = rain_forecasts.next_day_rain_forecast(spark, sf_mid).toPandas()
    pairs = rain_forecasts.day_pairs(read_weather(spark, sf_mid))
    share, n = pairs.where("YEARMODA < 20180101").agg(F.avg("R"), F.count("*")).first()
    assert n >= 1000 and len(rows) == pairs.where("YEARMODA > 20180000").count() > 100
    assert not rows.duplicated(["STNCDE", "YEARMODA"]).any()
    assert ((rows.probability - rows.R) ** 2).mean() <= 1.05 * ((share - rows.R) ** 2).mean()
    assert (rows.prediction == (rows.probability > 0.5)).all()


def test_later_readings_leave_a_forecast_unchanged(spark, sf_mid):
    def later(table):
        """Made-up readings from July 2018 on."""
        late = pc.greater_equal(table["YEARMODA"], 20180701)
        for name, value in (("TEMP", -40.0), ("PRCP", 9.0), ("SLP", None)):
            column = pc.if_else(late, pa.scalar(value, pa.float64()), table[name])
            table = table.set_column(table.schema.get_field_index(name), name, column)
        return table

    chances = lambda base: {
        (r.STNCDE, r.YEARMODA): r.probability for r in rain_forecasts.next_day_rain_forecast(spark, base).where("YEARMODA <= 20180701").collect()
    }
    before, after = chances(sf_mid), chances(altered(sf_mid, later))
    assert before.keys() == after.keys() and len(before) > 50
    assert all(before[k] == pytest.approx(after[k], abs=1e-9) for k in before)


def test_forecast_without_training_days(spark, sf_mid):
    base = altered(sf_mid, lambda t: t.filter(pc.greater_equal(t["YEARMODA"], 20180101)))
    rows = rain_forecasts.next_day_rain_forecast(spark, base).collect()
    assert rows and all(r.probability is None and r.prediction is None for r in rows)


def test_scoring_survives_stops_and_any_batching(spark, sf_mid):
    table = pq.read_table(f"{sf_mid}/weather_raw.parquet")
    folder, out = tempfile.mkdtemp(prefix="brisa-weather-"), tempfile.mkdtemp(prefix="brisa-out-")
    os.mkdir(f"{folder}/weather_raw.parquet")
    step = -(-len(table) // 4)
    for part in range(3):
        pq.write_table(table.slice(part * step, step), f"{folder}/weather_raw.parquet/{part}.parquet")
    rain_scoring.saved_scorer(spark, sf_mid, out)  # the whole training years; the stream brings 2018
    rain_scoring.rain_scoring_stream(spark, folder, out, max_files_per_trigger=2)
    pq.write_table(table.slice(3 * step), f"{folder}/weather_raw.parquet/3.parquet")
    got = rain_scoring.rain_scoring_stream(spark, folder, out, max_files_per_trigger=1)
    whole = rain_scoring.rain_scoring_stream(spark, sf_mid)
    key = lambda r: tuple(str(v) for v in r[:4])
    a, b = sorted(got.collect(), key=key), sorted(whole.collect(), key=key)
    assert len(a) == len(b) == pc.sum(pc.equal(table["src_year"], 2018)).as_py()
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x.prediction == y.prediction
        assert x.probability == pytest.approx(y.probability, abs=1e-6) if y.probability is not None else x.probability is None


def test_scores_follow_the_saved_model_and_its_means(spark, sf_mid):
    rows = rain_scoring.rain_scoring_stream(spark, sf_mid)
    known = rows.where("R is not null and probability is not null")
    area, _ = curves.areas(curves.cumulative_scores(known.select(F.col("probability").alias("score"), F.col("R").cast("double").alias("label"))))
    assert known.count() >= 300 and area > 0.75
    model = rain_scoring.fit_scorer(spark, sf_mid)
    weather = read_weather(spark, sf_mid)
    record = weather.where("src_year = 2018 and PRCP <> 99.99 and SLP is not null").limit(1)
    valid = weather.where(f"src_year < 2018 and PRCP <> {SENTINELS['PRCP']}").agg(F.avg("PRCP")).first()[0]
    coded, mean = (record.withColumn("PRCP", F.lit(v)) for v in (SENTINELS["PRCP"], valid))
    chance = lambda r: rain_scoring.score_records(model, r).first().probability
    assert chance(coded) == pytest.approx(chance(mean), abs=1e-12)
    assert chance(record.withColumn("TEMP", F.lit(None).cast("double"))) is None
