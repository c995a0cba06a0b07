"""Station jobs against plain versions, and clusters against their law."""

import datetime
import math
from itertools import groupby

import numpy as np
import pytest

from brisa.operators.clustering import settled_clusters
from brisa.plans import station_climate
from brisa.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA


def weather_of(spark, rows):
    """Invented station-days, written as a table: (station, day, TEMP, PRCP), all other readings null."""
    from brisa.session import fresh_dir

    folder = fresh_dir(spark, "test-weather")
    loaded = datetime.datetime(2019, 1, 1)
    full = []
    for station, day, temp, prcp in rows:
        known = {"STNCDE": station, "YEARMODA": int(day.strftime("%Y%m%d")), "TEMP": temp, "PRCP": prcp, "src_year": day.year, "ingested_at": loaded}
        full.append(tuple(known.get(c) for c in WEATHER_COLUMNS))
    spark.createDataFrame(full, WEATHER_SCHEMA).write.parquet(f"{folder}/weather_raw.parquet")
    return folder


def check_settled(points, clusters, k):
    points, clusters = np.array(points), np.array(clusters)
    used = sorted(set(clusters))
    assert len(used) == min(k, len({tuple(p) for p in points}))
    centres = np.array([points[clusters == c].mean(axis=0) for c in used])
    distance = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(axis=2))
    own = distance[np.arange(len(points)), [used.index(c) for c in clusters]]
    assert (own <= distance.min(axis=1) * (1 + 1e-6) + 1e-4).all()


@pytest.mark.parametrize("n,different", [(1, 1), (4, 4), (40, 3), (300, 300), (60, 6)])
def test_clusters_settle(spark, n, different):
    rng = np.random.default_rng(n)
    base = rng.normal(size=(different, 3)).round(3)
    points = [base[i % different].tolist() for i in range(n)]
    rows = spark.createDataFrame(list(enumerate(points)), "id long, point array<double>").persist()
    found = sorted(settled_clusters(rows, "point", "id", 6).collect())
    check_settled([r.point for r in found], [r.cluster for r in found], 6)
    rows.unpersist()


def test_climate_zones(spark):
    rng = np.random.default_rng(2)
    rows = []
    for station in range(100001, 100041):
        base, wet = rng.normal(60, 15), rng.random()
        rows += [(station, datetime.date(2010, m, 5), float(base + 10 * math.sin(m)), float(wet * m)) for m in range(1, 13)]
    rows += [(100099, datetime.date(2010, 1, 1), 20.0, 1.0), (100098, datetime.date(2010, 1, 1), None, 99.99)]
    found = station_climate.station_climate_zones(spark, weather_of(spark, rows)).collect()
    assert len(found) == 40
    values = np.array([r.temps + r.prcps for r in found])
    check_settled((values - values.mean(axis=0)) / values.std(axis=0), [r.zone for r in found], 6)


def test_no_station_has_a_full_profile(spark):
    found = station_climate.station_climate_zones(spark, weather_of(spark, [(100001, datetime.date(2010, 1, 1), 20.0, 1.0)]))
    assert found.columns == ["STNCDE", "zone", "temps", "prcps"] and found.count() == 0


def test_series_covers_long_gaps_and_leap_days(spark):
    days = {datetime.date(2011, 12, 30): 10.0, datetime.date(2012, 3, 2): 73.0, datetime.date(2012, 3, 3): 5.0, datetime.date(2016, 3, 1): 1466.0}
    found = sorted(station_climate.daily_temperature_series(spark, weather_of(spark, [(100001, d, t, None) for d, t in days.items()])).collect())
    first, last = min(days), max(days)
    assert [r.day for r in found] == [first + datetime.timedelta(k) for k in range((last - first).days + 1)]
    assert datetime.date(2012, 2, 29) in {r.day for r in found}
    known = sorted(days)
    for r in found:
        assert r.observed == (r.day in days)
        assert r.temp == pytest.approx(np.interp(r.day.toordinal(), [d.toordinal() for d in known], [days[d] for d in known]))


def test_trend_ignores_the_level_and_the_seasons(spark):
    rng = np.random.default_rng(4)
    start = datetime.date(2009, 1, 1)
    temps = [(start + datetime.timedelta(int(k)), float(2 * k / 3652.5 + rng.normal())) for k in range(0, 3600, 7)]
    rows = [(station, d, t + add, None) for station, add in ((1, 0.0), (2, 500.0)) for d, t in temps]
    rows += [(3, start, 5.0, None), (4, start, 5.0, None), (4, datetime.date(2009, 2, 1), 7.0, None)]
    found = {r.STNCDE: r for r in station_climate.station_temperature_trend(spark, weather_of(spark, rows)).collect()}
    assert found[1].trend == pytest.approx(found[2].trend) and found[1].std_error == pytest.approx(found[2].std_error)
    assert abs(found[1].trend - 2) < 4 * found[1].std_error < 1
    assert found[3].trend is None and found[3].std_error is None and found[4].trend == 0 and found[4].std_error is None


def test_suspects_by_plain_medians(spark):
    rng = np.random.default_rng(5)
    rows = []
    for station, n in ((1, 9), (2, 10), (3, 1), (4, 30)):
        temps = rng.integers(0, 4, n).astype(float) if station != 4 else np.where(np.arange(n) < 28, 7.0, 8.0)
        temps[:1] = 400.0 if n > 1 else temps[:1]
        rows += [(station, datetime.date(2010 + k // 28, 3, k % 28 + 1), float(t), None) for k, t in enumerate(temps)]
    want = []
    for station, group in groupby(rows, key=lambda r: r[0]):
        group = list(group)
        usual = np.median([r[2] for r in group])
        spread = np.median([abs(r[2] - usual) for r in group])
        want += [(s, int(d.strftime("%Y%m%d")), t, usual, spread) for s, d, t, _ in group if abs(t - usual) > 5 * 1.4826 * spread]
    found = [tuple(r) for r in station_climate.suspect_temperatures(spark, weather_of(spark, rows)).collect()]
    assert sorted(found) == sorted(want) and len(want) >= 4
