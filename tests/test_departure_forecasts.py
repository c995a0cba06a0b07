"""Forecast departures against plain forecasts, and their independence of later records."""

import datetime
import random

import pytest

from brisa.plans.departure_forecasts import departure_forecast
from brisa.session import fresh_dir
from oracle import duck


def written(spark, rows):
    folder = fresh_dir(spark, "test-routes")
    full = [(i, line, time) for i, (line, time) in enumerate(rows)]
    spark.createDataFrame(full, "line_id long, line string, logged_at timestamp").write.parquet(f"{folder}/route_lines.parquet")
    return folder


def forecasts(spark, folder):
    return {(r.city, r.month): (r.departures, r.forecast) for r in departure_forecast(spark, folder).collect()}


def errors(found, history):
    """Mean squared error of the forecast, of the usual month and of last year's month; ``history`` counts by city, year, month."""
    total = {}
    for (city, year, _), n in history.items():
        total[city] = total.get(city, 0) + (n if year < 2018 else 0)
    plain = [(forecast - n, total[c] / 108 - n, history.get((c, 2017, m), 0) - n) for (c, m), (n, forecast) in found.items()]
    return [sum(e[k] ** 2 for e in plain) / len(plain) for k in range(3)]


def test_forecast_is_as_good_as_the_better_plain_one(spark, sf_mid):
    found = forecasts(spark, sf_mid)
    sql = """SELECT lower(trim(regexp_replace(string_split(line, ',')[1], '\\s+', ' ', 'g'))) AS city, year(logged_at) AS y, month(logged_at) AS m, count(*) AS n
    FROM route_lines WHERE len(string_split(line, ',')) > 1 AND trim(regexp_replace(string_split(line, ',')[2], '\\s+', ' ', 'g')) <> '' GROUP BY ALL"""
    history = {(r.city, r.y, r.m): r.n for r in duck(sql, sf_mid).itertuples() if r.city and 2009 <= r.y <= 2018}
    assert {c for c, _ in found} == {c for c, y, _ in history if y < 2018}
    assert all(n == history.get((c, 2018, m), 0) and f >= 0 for (c, m), (n, f) in found.items())
    own, usual, before = errors(found, history)
    assert own <= 1.05 * min(usual, before)


@pytest.mark.parametrize("seasonal", [True, False])
def test_invented_cities_with_and_without_seasons(spark, seasonal):
    rng = random.Random(4)
    rows, history = [], {}
    for city in ("north", "south"):
        for year in range(2009, 2019):
            for month in range(1, 13):
                n = (30 if month in (6, 7) else 2) + rng.randint(0, 1) if seasonal else rng.randint(0, 12)
                history[city, year, month] = n
                rows += [(f" {city.upper()} , x", datetime.datetime(year, month, 9))] * n
    found = forecasts(spark, written(spark, rows))
    own, usual, before = errors(found, history)
    assert own <= 1.05 * min(usual, before)
    later = [(f"{c}, y", datetime.datetime(2018, 3, 3)) for c in ("north", "new")] * 50
    changed = forecasts(spark, written(spark, rows + later))
    assert {k: f for k, (_, f) in changed.items()} == pytest.approx({k: f for k, (_, f) in found.items()})


def test_no_routes(spark):
    assert forecasts(spark, written(spark, [("no comma", datetime.datetime(2010, 1, 1))])) == {}
