"""Weather reports over current station-day records and data-quality checks over the raw records.

"Current rows" are, for each station and real calendar day from 2009-01-01 to 2018-12-31, the record loaded last
(see :func:`brisa.operators.dedupe.current_rows`). Each report reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS, is_measured, period_date, utc_date
from brisa.operators.dedupe import current_rows
from brisa.operators.runs import day_runs
from brisa.operators.splits import keyed_split
from brisa.operators.topk import top_k
from brisa.sources.tables import read_weather

HOT_ABOVE = 100.0
COLD_BELOW = 10.0
PRCP_CODE = SENTINELS["PRCP"]
TEMP_CODE = SENTINELS["MAX"]

# Quantile sketches keep 1/accuracy relative rank error. Per-year groups are large, so their partial summaries are
# kept at 0.1% (ten times inside the one-percent allowance); a station has at most one value per day, so its
# summaries stay small even at 0.01%.
YEAR_QUANTILE_ACCURACY = 1000
STATION_QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _current(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return current_rows(read_weather(spark, base_dir), columns)


def _year() -> F.Column:
    return F.year("obs_date")


# DuckDB text of the current rows, shared by the reference SQL of this module. Ties on ingested_at are settled by the
# remaining columns, largest first, as the Spark side does.
_ORDER_REST = ", ".join(
    f'"{c}" DESC NULLS LAST'
    for c in ["TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP",
              "F", "R", "S", "H", "Th", "To", "FRSHTT", "src_year"]
)
CURRENT_ROWS_SQL = f"""
WITH v AS (
  SELECT *, CAST(try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') AS DATE) AS obs_date FROM weather_raw
  WHERE length(CAST(YEARMODA AS VARCHAR)) = 8 AND YEARMODA BETWEEN 20090101 AND 20181231
), cur AS (
  SELECT * FROM v WHERE obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY STNCDE, YEARMODA ORDER BY ingested_at DESC, {_ORDER_REST}) = 1
)
"""


# --- rankings ------------------------------------------------------------------------------------------------------


def hottest_days_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten hottest current station-days of each year: TEMP descending, then station, then day."""
    cur = _current(spark, base_dir, ["TEMP"]).where(F.col("TEMP").isNotNull()).withColumn("year", _year())
    top = top_k(cur, ["year"], [F.col("TEMP").desc(), F.col("STNCDE"), F.col("YEARMODA")], 10)
    return top.select("year", F.col("rank").cast("int"), "STNCDE", "YEARMODA", "TEMP")


HOTTEST_DAYS_TOP10_SQL = CURRENT_ROWS_SQL + """
SELECT year, CAST(rank AS INT) AS rank, STNCDE, YEARMODA, TEMP FROM (
  SELECT CAST(year(obs_date) AS INT) AS year, STNCDE, YEARMODA, TEMP,
         row_number() OVER (PARTITION BY year(obs_date) ORDER BY TEMP DESC, STNCDE, YEARMODA) AS rank
  FROM cur WHERE TEMP IS NOT NULL) WHERE rank <= 10
"""


def wettest_stations_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten stations with the most measured precipitation in each year; ties by station."""
    cur = _current(spark, base_dir, ["PRCP"]).where(is_measured("PRCP", PRCP_CODE))
    totals = cur.groupBy(_year().alias("year"), "STNCDE").agg(F.sum("PRCP").alias("total_prcp"))
    top = top_k(totals, ["year"], [F.col("total_prcp").desc(), F.col("STNCDE")], 10)
    return top.select("year", F.col("rank").cast("int"), "STNCDE", "total_prcp")


WETTEST_STATIONS_TOP10_SQL = CURRENT_ROWS_SQL + """
, t AS (SELECT CAST(year(obs_date) AS INT) AS year, STNCDE, sum(PRCP) AS total_prcp FROM cur
        WHERE PRCP IS NOT NULL AND PRCP <> 99.99 GROUP BY 1, 2)
SELECT year, CAST(rank AS INT) AS rank, STNCDE, total_prcp FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_prcp DESC, STNCDE) AS rank FROM t) WHERE rank <= 10
"""


# --- yearly and station counts -------------------------------------------------------------------------------------


def flag_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: current station-days and how many reported fog, rain, snow, hail, thunder and tornado."""
    flags = {"F": "fog_days", "R": "rain_days", "S": "snow_days", "H": "hail_days", "Th": "thunder_days",
             "To": "tornado_days"}
    cur = _current(spark, base_dir, list(flags))
    return cur.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c) == 1).alias(n) for c, n in flags.items()]
    )


FLAG_DAY_COUNTS_SQL = CURRENT_ROWS_SQL + """
SELECT CAST(year(obs_date) AS INT) AS year, count(*) AS rows,
  count(*) FILTER (WHERE F = 1) AS fog_days, count(*) FILTER (WHERE R = 1) AS rain_days,
  count(*) FILTER (WHERE S = 1) AS snow_days, count(*) FILTER (WHERE H = 1) AS hail_days,
  count(*) FILTER (WHERE Th = 1) AS thunder_days, count(*) FILTER (WHERE "To" = 1) AS tornado_days
FROM cur GROUP BY 1
"""


def station_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: days in the year, days with a current record, days missing, first and last day."""
    cur = _current(spark, base_dir, [])
    agg = cur.groupBy("STNCDE", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("observed_days"), F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day")
    )
    expected = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))).cast("int")
    return agg.select(
        "STNCDE",
        "year",
        expected.alias("expected_days"),
        "observed_days",
        (expected - F.col("observed_days")).alias("missing_days"),
        "first_day",
        "last_day",
    )


STATION_COVERAGE_GAPS_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, CAST(year(obs_date) AS INT) AS year,
  CAST(dayofyear(make_date(CAST(year(obs_date) AS BIGINT), 12, 31)) AS INT) AS expected_days,
  count(DISTINCT obs_date) AS observed_days,
  dayofyear(make_date(CAST(year(obs_date) AS BIGINT), 12, 31)) - count(DISTINCT obs_date) AS missing_days,
  min(obs_date) AS first_day, max(obs_date) AS last_day
FROM cur GROUP BY STNCDE, year(obs_date)
"""


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per (yearly file, year described), whether that is a late or early delivery, and the longest delay."""
    weather = read_weather(spark, base_dir).select("src_year", "YEARMODA", "ingested_at")
    obs_year = F.floor(F.col("YEARMODA") / 10000).cast("int")
    delay = F.datediff(utc_date(F.col("ingested_at")), period_date("YEARMODA"))
    agg = weather.groupBy("src_year", obs_year.alias("obs_year")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(delay).cast("int").alias("max_delay_days")
    )
    return agg.select(
        "src_year",
        "obs_year",
        "rows",
        (F.col("src_year") > F.col("obs_year")).alias("late"),
        (F.col("src_year") < F.col("obs_year")).alias("early"),
        "max_delay_days",
    )


LATE_ARRIVALS_REPORT_SQL = """
WITH v AS (
  SELECT src_year, CAST(floor(YEARMODA / 10000) AS INT) AS obs_year, ingested_at,
    CASE WHEN length(CAST(YEARMODA AS VARCHAR)) = 8 AND YEARMODA BETWEEN 20090101 AND 20181231
         THEN CAST(try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM weather_raw)
SELECT src_year, obs_year, count(*) AS rows, src_year > obs_year AS late, src_year < obs_year AS early,
  CAST(max(CAST(ingested_at AS DATE) - d) AS INT) AS max_delay_days
FROM v GROUP BY src_year, obs_year
"""


def rain_flag_vs_prcp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, the rain flag cross-counted against measured precipitation, and their agreement."""
    cur = _current(spark, base_dir, ["R", "PRCP"])
    cur = cur.where(F.col("R").isNotNull() & is_measured("PRCP", PRCP_CODE))
    wet = F.col("PRCP") > 0
    agg = cur.groupBy(_year().alias("year")).agg(
        F.count_if((F.col("R") == 1) & wet).alias("flag_wet"),
        F.count_if((F.col("R") == 1) & ~wet).alias("flag_dry"),
        F.count_if((F.col("R") == 0) & wet).alias("noflag_wet"),
        F.count_if((F.col("R") == 0) & ~wet).alias("noflag_dry"),
    )
    total = F.col("flag_wet") + F.col("flag_dry") + F.col("noflag_wet") + F.col("noflag_dry")
    return agg.withColumn("agreement", (F.col("flag_wet") + F.col("noflag_dry")) / total)


RAIN_FLAG_VS_PRCP_SQL = CURRENT_ROWS_SQL + """
SELECT *, (flag_wet + noflag_dry) / (flag_wet + flag_dry + noflag_wet + noflag_dry) AS agreement FROM (
SELECT CAST(year(obs_date) AS INT) AS year,
  count(*) FILTER (WHERE R = 1 AND PRCP > 0) AS flag_wet, count(*) FILTER (WHERE R = 1 AND PRCP <= 0) AS flag_dry,
  count(*) FILTER (WHERE R = 0 AND PRCP > 0) AS noflag_wet, count(*) FILTER (WHERE R = 0 AND PRCP <= 0) AS noflag_dry
FROM cur WHERE R IS NOT NULL AND PRCP IS NOT NULL AND PRCP <> 99.99 GROUP BY 1)
"""


def station_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: days, temperature statistics, precipitation total and rain, hot and cold days."""
    cur = _current(spark, base_dir, ["TEMP", "MAX", "MIN", "PRCP", "R"])
    return cur.groupBy("STNCDE", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("TEMP").alias("mean_temp"),
        F.max(F.when(F.col("MAX") != TEMP_CODE, F.col("MAX"))).alias("max_temp"),
        F.min(F.when(F.col("MIN") != TEMP_CODE, F.col("MIN"))).alias("min_temp"),
        F.sum(F.when(F.col("PRCP") != PRCP_CODE, F.col("PRCP"))).alias("total_prcp"),
        F.count_if(F.col("R") == 1).alias("rain_days"),
        F.count_if(F.col("TEMP") > HOT_ABOVE).alias("hot_days"),
        F.count_if(F.col("TEMP") < COLD_BELOW).alias("cold_days"),
    )


STATION_YEAR_SUMMARY_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, CAST(year(obs_date) AS INT) AS year, count(*) AS days, avg(TEMP) AS mean_temp,
  max(CASE WHEN "MAX" <> 9999.9 THEN "MAX" END) AS max_temp, min(CASE WHEN "MIN" <> 9999.9 THEN "MIN" END) AS min_temp,
  sum(CASE WHEN PRCP <> 99.99 THEN PRCP END) AS total_prcp, count(*) FILTER (WHERE R = 1) AS rain_days,
  count(*) FILTER (WHERE TEMP > 100.0) AS hot_days, count(*) FILTER (WHERE TEMP < 10.0) AS cold_days
FROM cur GROUP BY STNCDE, year(obs_date)
"""


def monthly_climate_normals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and calendar month over all years: mean temperature and mean measured daily precipitation."""
    cur = _current(spark, base_dir, ["TEMP", "PRCP"])
    prcp = F.when(F.col("PRCP") != PRCP_CODE, F.col("PRCP"))
    return cur.groupBy("STNCDE", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("TEMP").alias("mean_temp"),
        F.count("TEMP").alias("temp_days"),
        F.avg(prcp).alias("mean_prcp"),
        F.count(prcp).alias("prcp_days"),
    )


MONTHLY_CLIMATE_NORMALS_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, CAST(month(obs_date) AS INT) AS month, count(*) AS days, avg(TEMP) AS mean_temp,
  count(TEMP) AS temp_days, avg(CASE WHEN PRCP <> 99.99 THEN PRCP END) AS mean_prcp,
  count(CASE WHEN PRCP <> 99.99 THEN PRCP END) AS prcp_days
FROM cur GROUP BY STNCDE, month(obs_date)
"""


def station_monthly_rainfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, year and month: measured precipitation total, measured and missing days, wet days."""
    cur = _current(spark, base_dir, ["PRCP"])
    measured = is_measured("PRCP", PRCP_CODE)
    return cur.groupBy("STNCDE", _year().alias("year"), F.month("obs_date").alias("month")).agg(
        F.sum(F.when(measured, F.col("PRCP"))).alias("total_prcp"),
        F.count_if(measured).alias("measured_days"),
        F.count_if(~measured).alias("missing_days"),
        F.count_if(measured & (F.col("PRCP") > 0)).alias("wet_days"),
    )


STATION_MONTHLY_RAINFALL_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
  sum(CASE WHEN PRCP <> 99.99 THEN PRCP END) AS total_prcp,
  count(*) FILTER (WHERE PRCP IS NOT NULL AND PRCP <> 99.99) AS measured_days,
  count(*) FILTER (WHERE PRCP IS NULL OR PRCP = 99.99) AS missing_days,
  count(*) FILTER (WHERE PRCP IS NOT NULL AND PRCP <> 99.99 AND PRCP > 0) AS wet_days
FROM cur GROUP BY STNCDE, year(obs_date), month(obs_date)
"""


def weather_split_70_30(spark: SparkSession, base_dir: str, seed: int = 1234, share: float = 0.7) -> DataFrame:
    """A reproducible seeded train/test assignment of the current station-days, keyed by station and day."""
    cur = _current(spark, base_dir, [])
    return keyed_split(cur, ["STNCDE", "YEARMODA"], share, seed).select("STNCDE", "YEARMODA", "train")


# --- windows over days ---------------------------------------------------------------------------------------------


def temp_moving_average_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing mean temperature per station and day, by calendar date (missing days add nothing)."""
    cur = _current(spark, base_dir, ["TEMP"]).where(F.col("TEMP").isNotNull())
    w = Window.partitionBy("STNCDE").orderBy(F.unix_date("obs_date")).rangeBetween(-6, 0)
    return cur.select(
        "STNCDE", "YEARMODA", "TEMP", F.avg("TEMP").over(w).alias("avg7"), F.count("TEMP").over(w).cast("int").alias("n7")
    )


TEMP_MOVING_AVERAGE_7D_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, YEARMODA, TEMP,
  avg(TEMP) OVER w AS avg7, CAST(count(TEMP) OVER w AS INT) AS n7
FROM cur WHERE TEMP IS NOT NULL
WINDOW w AS (PARTITION BY STNCDE ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def temperature_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station-day's TEMP minus the station's mean TEMP for that calendar month over all years."""
    cur = _current(spark, base_dir, ["TEMP"]).where(F.col("TEMP").isNotNull())
    w = Window.partitionBy("STNCDE", F.month("obs_date"))
    normal = F.avg("TEMP").over(w)
    return cur.select("STNCDE", "YEARMODA", "TEMP", normal.alias("normal"), (F.col("TEMP") - normal).alias("anomaly"))


TEMPERATURE_ANOMALY_SQL = CURRENT_ROWS_SQL + """
SELECT STNCDE, YEARMODA, TEMP, avg(TEMP) OVER w AS normal, TEMP - avg(TEMP) OVER w AS anomaly
FROM cur WHERE TEMP IS NOT NULL WINDOW w AS (PARTITION BY STNCDE, month(obs_date))
"""


def heat_wave_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with TEMP above 100 at one station, with the peak temperature."""
    cur = _current(spark, base_dir, ["TEMP"])
    runs = day_runs(cur, ["STNCDE"], "obs_date", F.col("TEMP") > HOT_ABOVE, [F.max("TEMP").alias("peak_temp")])
    return runs.where(F.col("days") >= 3).select("STNCDE", "start_day", "end_day", "days", "peak_temp")


def cold_spell_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with TEMP below 10 at one station, with the lowest temperature."""
    cur = _current(spark, base_dir, ["TEMP"])
    runs = day_runs(cur, ["STNCDE"], "obs_date", F.col("TEMP") < COLD_BELOW, [F.min("TEMP").alias("lowest_temp")])
    return runs.where(F.col("days") >= 3).select("STNCDE", "start_day", "end_day", "days", "lowest_temp")


def _runs_sql(cond: str, agg: str) -> str:
    return CURRENT_ROWS_SQL + f"""
, f AS (SELECT STNCDE, obs_date, TEMP, obs_date - CAST(row_number() OVER (PARTITION BY STNCDE ORDER BY obs_date) AS INT) AS g
        FROM cur WHERE {cond})
SELECT STNCDE, min(obs_date) AS start_day, max(obs_date) AS end_day, CAST(count(*) AS INT) AS days, {agg}
FROM f GROUP BY STNCDE, g HAVING count(*) >= 3
"""


HEAT_WAVE_RUNS_SQL = _runs_sql("TEMP > 100.0", "max(TEMP) AS peak_temp")
COLD_SPELL_RUNS_SQL = _runs_sql("TEMP < 10.0", "min(TEMP) AS lowest_temp")


def wet_spell_longest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year: the longest run of consecutive rain-flagged days, its first day, and the wet days.

    The station-year rows and the runs come from the same window partitioning, so the grouping stages reuse it.
    """
    cur = _current(spark, base_dir, ["R"]).withColumn("year", _year())
    wet = F.col("R") == 1
    # Wet days sort first, so a wet day's row number is its rank among the wet days of its station-year.
    w = Window.partitionBy("STNCDE", "year").orderBy(F.col("_wet").desc(), F.col("obs_date"))
    island = F.when(F.col("_wet"), F.date_sub(F.col("obs_date"), F.row_number().over(w).cast("int")))
    marked = cur.withColumn("_wet", F.coalesce(wet, F.lit(False))).withColumn("_island", island)
    runs = marked.groupBy("STNCDE", "year", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("obs_date").alias("_start"), F.max("_wet").alias("_is_wet")
    )
    best = F.max(F.when(F.col("_is_wet"), F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"))))
    per = runs.groupBy("STNCDE", "year").agg(
        best.alias("_best"), F.sum(F.when(F.col("_is_wet"), F.col("_len")).otherwise(0)).alias("wet_days")
    )
    return per.select(
        "STNCDE",
        "year",
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("int").alias("longest"),
        F.date_from_unix_date(F.negative(F.col("_best._neg"))).alias("start_day"),
        F.col("wet_days").cast("bigint").alias("wet_days"),
    )


WET_SPELL_LONGEST_SQL = CURRENT_ROWS_SQL + """
, c AS (SELECT STNCDE, CAST(year(obs_date) AS INT) AS year, obs_date, R FROM cur),
f AS (SELECT STNCDE, year, obs_date,
        obs_date - CAST(row_number() OVER (PARTITION BY STNCDE, year ORDER BY obs_date) AS INT) AS g
      FROM c WHERE R = 1),
r AS (SELECT STNCDE, year, count(*) AS len, min(obs_date) AS start FROM f GROUP BY STNCDE, year, g),
b AS (SELECT STNCDE, year, len, start FROM r
      QUALIFY row_number() OVER (PARTITION BY STNCDE, year ORDER BY len DESC, start) = 1),
s AS (SELECT STNCDE, year, count(*) FILTER (WHERE R = 1) AS wet_days FROM c GROUP BY STNCDE, year)
SELECT s.STNCDE, s.year, CAST(coalesce(b.len, 0) AS INT) AS longest, b.start AS start_day, s.wet_days
FROM s LEFT JOIN b USING (STNCDE, year)
"""


# --- sketches ------------------------------------------------------------------------------------------------------


def temp_quantiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of current TEMP per year, with the exact count of values."""
    cur = _current(spark, base_dir, ["TEMP"]).where(F.col("TEMP").isNotNull())
    q = F.percentile_approx("TEMP", [0.05, 0.5, 0.95], YEAR_QUANTILE_ACCURACY)
    agg = cur.groupBy(_year().alias("year")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("year", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def station_temp_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of current TEMP per station over all years, with the exact count of values."""
    cur = _current(spark, base_dir, ["TEMP"]).where(F.col("TEMP").isNotNull())
    q = F.percentile_approx("TEMP", [0.25, 0.5, 0.75], STATION_QUANTILE_ACCURACY)
    agg = cur.groupBy("STNCDE").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("STNCDE", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))


def approx_stations_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reporting stations per valid day over all records, with the exact record count."""
    weather = read_weather(spark, base_dir).select("STNCDE", "YEARMODA").where(period_date("YEARMODA").isNotNull())
    agg = weather.groupBy("YEARMODA").agg(
        F.approx_count_distinct("STNCDE", DISTINCT_RSD).alias("est"), F.count(F.lit(1)).alias("records")
    )
    stations = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("records"))
    return agg.select("YEARMODA", stations.cast("bigint").alias("stations"), "records")


# --- validation ----------------------------------------------------------------------------------------------------


def frshtt_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose packed FRSHTT lost its leading zeros ('short') or disagrees with the six flags ('differs')."""
    flags = ["F", "R", "S", "H", "Th", "To"]
    weather = read_weather(spark, base_dir).select("STNCDE", "YEARMODA", "src_year", "ingested_at", "FRSHTT", *flags)
    complete = weather.where(F.col("FRSHTT").isNotNull())
    for c in flags:
        complete = complete.where(F.col(c).isNotNull())
    text = F.concat(*[F.col(c).cast("string") for c in flags])
    # Left-pad short texts only; lpad would also cut longer texts to six characters.
    padded = F.when(F.length("FRSHTT") < 6, F.lpad(F.col("FRSHTT"), 6, "0")).otherwise(F.col("FRSHTT"))
    out = complete.withColumn("flags_text", text).where(F.col("FRSHTT") != F.col("flags_text"))
    reason = F.when(padded == F.col("flags_text"), F.lit("short")).otherwise(F.lit("differs"))
    return out.select("STNCDE", "YEARMODA", "src_year", "ingested_at", "FRSHTT", "flags_text", reason.alias("reason"))


FRSHTT_MISMATCH_SQL = """
SELECT STNCDE, YEARMODA, src_year, ingested_at, FRSHTT, flags_text,
  CASE WHEN (CASE WHEN length(FRSHTT) >= 6 THEN FRSHTT ELSE lpad(FRSHTT, 6, '0') END) = flags_text
       THEN 'short' ELSE 'differs' END AS reason
FROM (SELECT *, concat(F, R, S, H, Th, "To") AS flags_text FROM weather_raw
      WHERE FRSHTT IS NOT NULL AND F IS NOT NULL AND R IS NOT NULL AND S IS NOT NULL AND H IS NOT NULL
        AND Th IS NOT NULL AND "To" IS NOT NULL)
WHERE FRSHTT <> flags_text
"""


def temperature_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose MIN exceeds MAX, or whose TEMP lies outside [MIN, MAX]; sentinel-coded MIN or MAX are skipped."""
    weather = read_weather(spark, base_dir).select("STNCDE", "YEARMODA", "src_year", "ingested_at", "TEMP", "MIN", "MAX")
    checked = weather.where(is_measured("MIN", TEMP_CODE) & is_measured("MAX", TEMP_CODE))
    reason = F.when(F.col("MIN") > F.col("MAX"), F.lit("min_above_max")).when(
        F.col("TEMP").isNotNull() & ((F.col("TEMP") < F.col("MIN")) | (F.col("TEMP") > F.col("MAX"))), F.lit("temp_outside")
    )
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull())


TEMPERATURE_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
SELECT STNCDE, YEARMODA, src_year, ingested_at, TEMP, "MIN", "MAX",
  CASE WHEN "MIN" > "MAX" THEN 'min_above_max'
       WHEN TEMP IS NOT NULL AND (TEMP < "MIN" OR TEMP > "MAX") THEN 'temp_outside' END AS reason
FROM weather_raw WHERE "MIN" IS NOT NULL AND "MAX" IS NOT NULL AND "MIN" <> 9999.9 AND "MAX" <> 9999.9)
WHERE reason IS NOT NULL
"""
