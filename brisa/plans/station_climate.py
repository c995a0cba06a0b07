"""Long-run views of each station: climate zones, temperature trend, a gapless series, suspect readings, extreme rain.

All build on the values loaded last for each station-day (:func:`brisa.operators.dedupe.latest_values`). A station has at most
one row per day of the ten-year period, which bounds every group and window here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS, is_measured, valid
from brisa.operators.clustering import settled_clusters
from brisa.operators.dedupe import latest_values
from brisa.session import fresh_dir
from brisa.sources.tables import read_weather

ZONES = 6
DAYS_PER_DECADE = 3652.5
SUSPECT_SPREADS = 5 * 1.4826  # five standard deviations, as median distances of normally distributed values
EULER = 0.5772156649
RETURN_YEARS = [10, 50, 100]

# The value loaded last per station-day and column, in DuckDB; ties take each column's largest value.
LATEST_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM weather_raw
  WHERE length(CAST(YEARMODA AS VARCHAR)) = 8 AND YEARMODA BETWEEN 20090101 AND 20181231
), newest AS (
  SELECT * FROM dated WHERE day IS NOT NULL
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY STNCDE, YEARMODA)
), cur AS (
  SELECT STNCDE, YEARMODA, day, max(TEMP) AS TEMP, max(PRCP) AS PRCP, month(day) AS m FROM newest GROUP BY ALL
)
"""


def _temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = latest_values(read_weather(spark, base_dir), ["TEMP"]).where("TEMP IS NOT NULL")
    return rows.withColumn("month", F.month("obs_date"))


def station_profiles(weather: DataFrame) -> DataFrame:
    """Per station the mean TEMP and PRCP of each calendar month, as two arrays; stations without one of them are left out."""
    cur = latest_values(weather, ["TEMP", "PRCP"]).withColumn("PRCP", valid("PRCP", SENTINELS["PRCP"]))
    months = cur.groupBy("STNCDE", F.month("obs_date").alias("month")).agg(F.avg("TEMP").alias("temp"), F.avg("PRCP").alias("prcp"))
    months = months.where("temp IS NOT NULL AND prcp IS NOT NULL")
    rows = months.groupBy("STNCDE").agg(F.array_sort(F.collect_list(F.struct("month", "temp", "prcp"))).alias("months"))
    return rows.where(F.size("months") == 12).select("STNCDE", F.col("months.temp").alias("temps"), F.col("months.prcp").alias("prcps"))


def station_climate_zones(spark: SparkSession, base_dir: str, zones: int = ZONES) -> DataFrame:
    """Stations grouped by their monthly temperature and precipitation, both standardised so that they weigh alike."""
    path = fresh_dir(spark, "station-profiles")
    station_profiles(read_weather(spark, base_dir)).write.parquet(path)
    profiles = spark.read.parquet(path)
    values = F.concat("temps", "prcps")
    spread = profiles.agg(F.array(*[F.struct(F.avg(values[i]).alias("m"), F.stddev_pop(values[i]).alias("s")) for i in range(24)])).first()[0]
    # A month in which all stations agree has a deviation of 0, or of next to nothing by rounding, and tells none apart.
    flat = [s.s is None or s.s <= 1e-12 * max(1.0, abs(s.m)) for s in spread]
    point = F.array(*[F.lit(0.0) if f else (values[i] - s.m) / s.s for i, (s, f) in enumerate(zip(spread, flat))])
    grouped = settled_clusters(profiles.withColumn("point", point), "point", "STNCDE", zones)
    return grouped.select("STNCDE", F.col("cluster").alias("zone"), "temps", "prcps")


def _median(values: F.Column) -> F.Column:
    """The middle of a sorted array, or the mean of the middle two."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def suspect_temperatures(spark: SparkSession, base_dir: str, spreads: float = SUSPECT_SPREADS) -> DataFrame:
    """Temperatures far from what the station usually has in that month, by medians, which the faults themselves don't move.

    The days of one station and calendar month, 310 at most, are gathered and judged together.
    """
    days = _temperatures(spark, base_dir)
    groups = days.groupBy("STNCDE", "month").agg(F.array_sort(F.collect_list(F.struct("TEMP", "YEARMODA"))).alias("days"))
    groups = groups.withColumn("usual", _median(F.col("days.TEMP")))
    distances = F.array_sort(F.transform("days", lambda d: F.abs(d["TEMP"] - F.col("usual"))))
    groups = groups.withColumn("distances", distances).withColumn("spread", _median(F.col("distances")))
    far = F.filter("days", lambda d: F.abs(d["TEMP"] - F.col("usual")) > F.lit(spreads) * F.col("spread"))
    return groups.select("STNCDE", "usual", "spread", F.explode(far).alias("day")).select("STNCDE", "day.YEARMODA", "day.TEMP", "usual", "spread")


SUSPECT_TEMPERATURES_SQL = LATEST_SQL + """
, u AS (SELECT *, median(TEMP) OVER (PARTITION BY STNCDE, m) AS usual FROM cur WHERE TEMP IS NOT NULL),
s AS (SELECT *, median(abs(TEMP - usual)) OVER (PARTITION BY STNCDE, m) AS spread FROM u)
SELECT STNCDE, YEARMODA, TEMP, usual, spread FROM s WHERE abs(TEMP - usual) > 5 * 1.4826 * spread
"""


def daily_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's temperature on every day from its first to its last reading, missing days on a straight line between."""
    days = _temperatures(spark, base_dir).select("STNCDE", F.col("obs_date").alias("day"), "TEMP")
    ahead = Window.partitionBy("STNCDE").orderBy("day")
    days = days.select("*", F.lead("day").over(ahead).alias("until"), F.lead("TEMP").over(ahead).alias("next"))
    gap = F.coalesce(F.date_diff("until", "day"), F.lit(1))
    rows = days.withColumn("gap", gap).select("*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("k"))
    between = F.col("TEMP") + (F.col("next") - F.col("TEMP")) * F.col("k") / F.col("gap")
    return rows.select(
        "STNCDE", F.date_add("day", F.col("k")).alias("day"), F.when(F.col("k") == 0, F.col("TEMP")).otherwise(between).alias("temp"),
        (F.col("k") == 0).alias("observed"),
    )


DAILY_TEMPERATURE_SERIES_SQL = LATEST_SQL + """
, o AS (SELECT STNCDE, day, TEMP FROM cur WHERE TEMP IS NOT NULL),
c AS (SELECT STNCDE, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM o GROUP BY STNCDE),
b AS (SELECT c.STNCDE, c.day, p.day AS d0, p.TEMP AS t0 FROM c ASOF JOIN o p ON c.STNCDE = p.STNCDE AND c.day >= p.day),
n AS (SELECT b.*, q.day AS d1, q.TEMP AS t1 FROM b ASOF JOIN o q ON b.STNCDE = q.STNCDE AND b.day <= q.day)
SELECT STNCDE, day, CASE WHEN d0 = d1 THEN t0 ELSE t0 + (t1 - t0) * (day - d0) / (d1 - d0) END AS temp, d0 = d1 AS observed FROM n
"""


def station_temperature_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degrees per decade by which each station warms, with the standard error, after taking out each month's mean.

    Rows are sent to their station's task once; the means, the line and what is left of each day are computed there.
    """
    month, station = Window.partitionBy("STNCDE", "month"), Window.partitionBy("STNCDE")
    x = F.date_diff("obs_date", F.lit("2014-01-01").cast("date")) / DAYS_PER_DECADE
    days = _temperatures(spark, base_dir).repartition("STNCDE")
    days = days.select("STNCDE", x.alias("x"), (F.col("TEMP") - F.avg("TEMP").over(month)).alias("y"))
    days = days.select("STNCDE", "y", (F.col("x") - F.avg("x").over(station)).alias("x"))
    fit = F.sum(F.col("x") * F.col("y")).over(station) / F.nullif(F.sum(F.col("x") * F.col("x")).over(station), F.lit(0.0))
    days = days.withColumn("trend", fit)
    left = F.sum(F.pow(F.col("y") - F.col("trend") * F.col("x"), F.lit(2)))
    error = F.when(F.count("*") > 2, F.sqrt(left / (F.count("*") - 2) / F.sum(F.col("x") * F.col("x"))))
    return days.groupBy("STNCDE").agg(F.count("*").alias("days"), F.first("trend").alias("trend"), error.alias("std_error"))


STATION_TEMPERATURE_TREND_SQL = LATEST_SQL + """
, a AS (SELECT STNCDE, (day - DATE '2014-01-01') / 3652.5 AS x, TEMP - avg(TEMP) OVER (PARTITION BY STNCDE, m) AS y FROM cur WHERE TEMP IS NOT NULL),
f AS (SELECT STNCDE, count(*) AS days, regr_slope(y, x) AS b, regr_sxx(y, x) AS sxx, avg(x) AS mx, avg(y) AS my FROM a GROUP BY STNCDE)
SELECT STNCDE, any_value(days) AS days, any_value(CASE WHEN days > 1 THEN b END) AS trend,
  CASE WHEN any_value(days) > 2 THEN sqrt(sum((y - my - b * (x - mx)) ** 2) / (any_value(days) - 2) / any_value(sxx)) END AS std_error
FROM a JOIN f USING (STNCDE) GROUP BY STNCDE
"""


def rainfall_return_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily precipitation that a station reaches once in 10, 50 and 100 years, from a Gumbel law fitted to its yearly maxima."""
    rain = latest_values(read_weather(spark, base_dir), ["PRCP"]).where(is_measured("PRCP", SENTINELS["PRCP"]))
    yearly = rain.groupBy("STNCDE", F.year("obs_date")).agg(F.max("PRCP").alias("top"))
    fits = yearly.groupBy("STNCDE").agg(F.count("*").alias("years"), F.avg("top").alias("mean_max"), F.stddev_samp("top").alias("s"))
    scale = F.col("s") * math.sqrt(6) / math.pi
    levels = [(F.col("mean_max") + scale * (-EULER - math.log(-math.log(1 - 1 / t)))).alias(f"level_{t}") for t in RETURN_YEARS]
    return fits.where("years > 1").select("STNCDE", "years", "mean_max", *levels)


RAINFALL_RETURN_LEVELS_SQL = LATEST_SQL + """
, y AS (SELECT STNCDE, year(day), max(PRCP) AS top FROM cur WHERE PRCP IS NOT NULL AND PRCP <> 99.99 GROUP BY ALL),
f AS (SELECT STNCDE, count(*) AS years, avg(top) AS m, stddev_samp(top) * sqrt(6) / pi() AS b FROM y GROUP BY STNCDE HAVING count(*) > 1)
SELECT STNCDE, years, m AS mean_max, m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 10)) AS level_10,
  m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 50)) AS level_50, m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 100)) AS level_100 FROM f
"""
