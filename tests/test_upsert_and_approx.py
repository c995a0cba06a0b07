import math
import tempfile

from pyspark.sql import functions as F

from brisa.functions.weather import period_date
from brisa.operators.dedupe import current_rows
from brisa.plans import route_queries, text_queries, upsert, weather_reports
from brisa.sources.tables import read_weather
from oracle import rows


def test_upsert_resumes_and_is_idempotent(spark, odd):
    table = tempfile.mkdtemp(prefix="brisa-upsert-")
    weather = read_weather(spark, odd)
    valid = weather.where(period_date("YEARMODA").isNotNull())
    # Merge the first three files, as a run that stopped would have left it.
    done = []
    for year in (2009, 2010, 2011):
        done = upsert.merge_file(spark, table, valid.where(F.col("src_year") == year), year, done)
    final = upsert.upsert_files(spark, weather, table)
    assert [c.src_year for c in upsert.committed(spark, table)] == list(range(2009, 2019))
    want = current_rows(weather).drop("obs_date")
    assert rows(final.toPandas()) == rows(want.select(*final.columns).toPandas())
    # Merging an already merged file again changes nothing, and a rerun merges nothing new.
    upsert.merge_file(spark, table, valid.where(F.col("src_year") == 2014), 2014)
    assert rows(upsert.current_table(spark, table).toPandas()) == rows(final.toPandas())
    rerun = upsert.upsert_files(spark, weather, table)
    assert rows(rerun.toPandas()) == rows(final.toPandas())
    log = upsert.committed(spark, table)
    assert len(log) == 11
    # A merge rewrites only the observation years its file touches; the other years keep their folders.
    assert sum(1 for y in log[-1].manifest if log[-1].manifest[y] != log[-2].manifest[y]) <= 2


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_quantiles_within_allowance(spark, sf_mid):
    cur = current_rows(read_weather(spark, sf_mid), ["TEMP"]).where(F.col("TEMP").isNotNull())
    by_year = {}
    for r in cur.select(F.year("obs_date").alias("y"), "TEMP").collect():
        by_year.setdefault(r["y"], []).append(r["TEMP"])
    for r in weather_reports.temp_quantiles_by_year(spark, sf_mid).collect():
        vals = by_year[r["year"]]
        assert r["n"] == len(vals)
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            assert _rank_ok(vals, v, q, len(vals))
    for r in weather_reports.station_temp_median_approx(spark, sf_mid).collect():
        assert r["q25"] <= r["median"] <= r["q75"]


def test_distinct_estimates_within_allowance(spark, odd):
    est = weather_reports.approx_stations_per_day(spark, odd)
    weather = read_weather(spark, odd).where(period_date("YEARMODA").isNotNull())
    exact = weather.groupBy("YEARMODA").agg(F.countDistinct("STNCDE").alias("x"))
    bad = est.join(exact, "YEARMODA").where(F.abs(F.col("stations") - F.col("x")) > 0.05 * F.col("x")).count()
    assert bad == 0
    r = text_queries.approx_distinct_pairs(spark, odd).first()
    assert abs(r["distinct_tokens"] / text_queries.token_counts(spark, odd).count() - 1) <= 0.02
    assert abs(r["distinct_pairs"] / text_queries.pair_counts(spark, odd).count() - 1) <= 0.02


def test_heavy_hitters_and_pair_volume(spark, odd):
    routes = spark.read.parquet(f"{odd}/route_lines.parquet")
    total = routes.count()
    exact = {r["line"]: r["count"] for r in routes.groupBy("line").count().collect()}
    got = {r["line"]: r["n"] for r in route_queries.approx_top_routes(spark, odd).collect()}
    for line, n in exact.items():
        if n >= 0.01 * total:
            assert line in got
        if n < 0.005 * total:
            assert line not in got
    for line, n in got.items():
        assert abs(n - exact[line]) <= 0.001 * total
    vol = route_queries.approx_city_pair_volume(spark, odd)
    assert vol.count() == vol.select("departure", "arrival").distinct().count()


def test_split_is_stable_and_near_seventy_percent(spark, sf_mid):
    a = weather_reports.weather_split_70_30(spark, sf_mid)
    b = weather_reports.weather_split_70_30(spark, sf_mid).repartition(7)
    assert rows(a.toPandas()) == rows(b.toPandas())
    n = a.count()
    share = a.where("train").count() / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)
    other = weather_reports.weather_split_70_30(spark, sf_mid, seed=99)
    assert a.join(other, ["STNCDE", "YEARMODA"]).where(a["train"] != other["train"]).count() > 0


def test_upsert_changes_agree_with_the_merges(spark, odd):
    changes = {r["src_year"]: r for r in upsert.station_day_upsert_changes(spark, odd).collect()}
    weather = read_weather(spark, odd)
    valid = weather.where(period_date("YEARMODA").isNotNull())
    assert sum(r["inserted"] for r in changes.values()) == current_rows(weather).count()
    assert sum(r["rows"] for r in changes.values()) == valid.count()
    # Replaying the merges one file at a time gives the same inserted counts per file.
    table = tempfile.mkdtemp(prefix="brisa-upsert-")
    done, seen = [], 0
    for year in sorted(changes):
        done = upsert.merge_file(spark, table, valid.where(F.col("src_year") == year), year, done)
        size = upsert.current_table(spark, table, done).count()
        assert size - seen == changes[year]["inserted"]
        seen = size
