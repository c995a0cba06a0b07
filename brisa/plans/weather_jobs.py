"""Weather batch jobs: daily rainfall, hot and cold days, cleaning, validation, repeat removal and the station-day upsert.

Every job takes the session, the folder holding the input tables and, for jobs that write outputs, an output folder
(by default a fresh folder below the session's shared work folder). Jobs that write return their result read back
from what they wrote, so the returned rows are exactly the delivered ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.functions.weather import PERIOD_END, PERIOD_START, SENTINELS, is_measured, numeric, yearmoda_date
from brisa.operators.cleaning import CLEAN_COLUMNS, clean_weather, sentinel_profile as _profile, valid_means
from brisa.operators.dedupe import drop_repeats
from brisa.operators.relational import sql
from brisa.sources.files import read_years
from brisa.session import fresh_dir
from brisa.sources import commits, fs
from brisa.sources.sinks import CSV_OPTIONS, read_csv_output, unmark_text, write_csv, write_ordered_csv, write_table
from brisa.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA, read_weather

# Yearly files covered by the daily reports.
REPORT_FIRST_YEAR = 2014
REPORT_LAST_YEAR = 2018

# Thresholds of the hot-day and cold-day reports, in degrees Fahrenheit (strict comparisons).
HOT_ABOVE = 100.0
COLD_BELOW = 10.0

DAY_REPORT_COLUMNS = ["src_year", "STNCDE", "YEARMODA", "TEMP", "MIN", "MAX", "PRCP", "FRSHTT"]
DAY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("STNCDE", T.IntegerType()),
        T.StructField("YEARMODA", T.IntegerType()),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("MIN", T.DoubleType()),
        T.StructField("MAX", T.DoubleType()),
        T.StructField("PRCP", T.DoubleType()),
        T.StructField("FRSHTT", T.StringType()),
        T.StructField("src_year", T.IntegerType()),
    ]
)


def _report_years(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("src_year").between(REPORT_FIRST_YEAR, REPORT_LAST_YEAR))


# --- daily rainfall ------------------------------------------------------------------------------------------------


def wet_rows(weather: DataFrame, above: float = 0.0) -> DataFrame:
    """Rows whose measured precipitation exceeds ``above``; null and 99.99-coded PRCP drop out."""
    return weather.where(is_measured("PRCP", SENTINELS["PRCP"]) & (F.col("PRCP") > F.lit(above)))


def daily_rainfall(weather: DataFrame, above: float = 0.0) -> DataFrame:
    """Total of the measured precipitation above ``above`` per yearly file and day, with the number of rows summed.

    Null and 99.99-coded PRCP are left out; a day without a kept row has no row.
    """
    wet = wet_rows(weather, above)
    return wet.groupBy("src_year", "YEARMODA").agg(
        F.sum("PRCP").alias("total_prcp"), F.count(F.lit(1)).alias("rows")
    )


RAINFALL_JOB_SQL = """
SELECT src_year, YEARMODA, sum(PRCP) AS total_prcp, count(*) AS rows
FROM weather_raw
WHERE src_year BETWEEN 2014 AND 2018 AND PRCP IS NOT NULL AND PRCP <> 99.99 AND PRCP > 0
GROUP BY src_year, YEARMODA
"""


def rainfall_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily rainfall of the 2014-2018 files, written as one header CSV output per file, ascending by day."""
    out_dir = out_dir or fresh_dir(spark, "rainfall")
    weather = read_weather(spark, base_dir).select("src_year", "YEARMODA", "PRCP")
    result = daily_rainfall(_report_years(weather))
    write_ordered_csv(result, out_dir, "src_year", ["YEARMODA"])
    schema = "YEARMODA int, total_prcp double, rows bigint, src_year int"
    back = read_csv_output(spark, out_dir, schema)
    return back.select("src_year", "YEARMODA", "total_prcp", "rows")


# --- hot and cold days ---------------------------------------------------------------------------------------------


def hot_days(weather: DataFrame, above: float = HOT_ABOVE) -> DataFrame:
    """Records with TEMP strictly above ``above``; repeats stay, columns unchanged."""
    return weather.where(F.col("TEMP") > F.lit(above)).select(*DAY_REPORT_COLUMNS)


def cold_days(weather: DataFrame, below: float = COLD_BELOW) -> DataFrame:
    """Records with TEMP strictly below ``below``; no season filter, repeats stay."""
    return weather.where(F.col("TEMP") < F.lit(below)).select(*DAY_REPORT_COLUMNS)


HOT_DAYS_JOB_SQL = """
SELECT src_year, STNCDE, YEARMODA, TEMP, "MIN", "MAX", PRCP, FRSHTT
FROM weather_raw WHERE src_year BETWEEN 2014 AND 2018 AND TEMP > 100.0
"""

COLD_DAYS_JOB_SQL = """
SELECT src_year, STNCDE, YEARMODA, TEMP, "MIN", "MAX", PRCP, FRSHTT
FROM weather_raw WHERE src_year BETWEEN 2014 AND 2018 AND TEMP < 10.0
"""


def _day_report(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    table = fresh_dir(spark, "day_report")
    write_table(rows, table)  # keeps every text exactly; CSV can't tell the text \\N from null
    rows = spark.read.schema(DAY_REPORT_SCHEMA).parquet(table).select(*DAY_REPORT_COLUMNS)
    write_ordered_csv(rows, out_dir, "src_year", ["YEARMODA", "STNCDE"])
    return rows


def hot_days_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hot-day records of the 2014-2018 files, one header CSV output per file, ascending by day then station."""
    weather = read_weather(spark, base_dir)
    return _day_report(spark, hot_days(_report_years(weather)), out_dir or fresh_dir(spark, "hot_days"))


def cold_days_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cold-day records of the 2014-2018 files, one header CSV output per file, ascending by day then station."""
    weather = read_weather(spark, base_dir)
    return _day_report(spark, cold_days(_report_years(weather)), out_dir or fresh_dir(spark, "cold_days"))


# --- sentinel means, profile and cleaning --------------------------------------------------------------------------


def sentinel_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the valid values of each sentinel-coded column, per yearly file."""
    return valid_means(read_weather(spark, base_dir))


SENTINEL_MEANS_SQL = "SELECT src_year, " + ", ".join(
    f'avg(CASE WHEN "{c}" <> {s} THEN "{c}" END) AS mean_{c}' for c, s in SENTINELS.items()
) + " FROM weather_raw GROUP BY src_year"


def sentinel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yearly file and sentinel-coded column: rows, nulls, sentinel codes, valid values and valid share."""
    return _profile(read_weather(spark, base_dir))


SENTINEL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT src_year, '{c}' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       count(*) FILTER (WHERE "{c}" = {s}) AS sentinels,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND "{c}" <> {s}) AS valid,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND "{c}" <> {s}) / count(*) AS valid_share
FROM weather_raw GROUP BY src_year"""
    for c, s in SENTINELS.items()
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ("STNCDE", "YEARMODA", "F", "R", "S", "H", "Th", "To") else T.DoubleType())
        for c in CLEAN_COLUMNS
    ]
)


def weather_clean_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impute each 2009-2018 file with its own means and write the training (2009-2017) and test (2018) tables.

    One write partitioned by ``split`` delivers both header CSV outputs (``<out>/split=train`` and
    ``<out>/split=test``) with the 19 cleaned columns in order, so the imputation runs once and nothing is cached.
    The returned rows carry ``split`` as well.
    """
    weather = read_weather(spark, base_dir).where(F.col("src_year").between(2009, 2018))
    return _deliver_clean(spark, weather, out_dir or fresh_dir(spark, "weather_clean"))


def weather_clean_of_files(
    spark: SparkSession, template: str, first: int = 2009, last: int = 2018, out_dir: str | None = None, years: list[int] | None = None
) -> DataFrame:
    """The cleaning job over raw yearly CSV files with a header, as :func:`write_csv` writes them.

    ``template`` names a year's file or folder, as in ``/data/weather/{year}.csv``; a row's year is the one in that name.
    Where files are missing, ``years`` lists the ones there are. Outputs are those of :func:`weather_clean_job`.
    """
    schema = T.StructType([f for f in WEATHER_SCHEMA.fields if f.name != "src_year"])
    weather = read_years(spark, template, first, last, schema, options=CSV_OPTIONS, years=years)
    return _deliver_clean(spark, weather, out_dir or fresh_dir(spark, "weather_clean"))


def _deliver_clean(spark: SparkSession, weather: DataFrame, out_dir: str) -> DataFrame:
    write_csv(clean_weather(weather), out_dir, partition_by="split")
    parts = []
    for split in ("train", "test"):
        folder = f"{out_dir}/split={split}"
        # A split without rows gets no folder from the partitioned write.
        if fs.exists(spark, folder):
            parts.append(read_csv_output(spark, folder, CLEAN_SCHEMA).withColumn("split", F.lit(split)))
    if not parts:
        return spark.createDataFrame([], T.StructType(CLEAN_SCHEMA.fields + [T.StructField("split", T.StringType())]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _clean_sql() -> str:
    names = {"DEWP": "DEW", "SLP": "SLVP", "STP": "STAP", "VISIB": "VISB", "WDSP": "WINDSPD", "GUST": "GUSTSPD",
             "MAX": "MAXIMUM", "MIN": "MINIMUM", "PRCP": "PRCPN"}
    means = ", ".join(f'avg(CASE WHEN "{c}" <> {SENTINELS[c]} THEN "{c}" END) AS m_{c}' for c in names)
    filled = {n: f'CASE WHEN w."{c}" = {SENTINELS[c]} THEN m.m_{c} ELSE w."{c}" END AS {n}' for c, n in names.items()}
    cols = []
    for c in CLEAN_COLUMNS:
        cols.append(filled.get(c, f'w."{c}"'))
    return (
        f"WITH m AS (SELECT src_year, {means} FROM weather_raw GROUP BY src_year) SELECT "
        + ", ".join(cols)
        + ", CASE WHEN w.src_year = 2018 THEN 'test' ELSE 'train' END AS split "
        + "FROM weather_raw w JOIN m USING (src_year) WHERE w.src_year BETWEEN 2009 AND 2018"
    )


WEATHER_CLEAN_JOB_SQL = _clean_sql()


# --- validation, repeats and upsert --------------------------------------------------------------------------------


def _validity(weather: DataFrame) -> DataFrame:
    d = yearmoda_date("YEARMODA")
    in_period = d.between(F.lit(PERIOD_START), F.lit(PERIOD_END))
    reason = (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(~in_period, F.lit("date_out_of_range"))
        .when(~F.col("STNCDE").between(100000, 999999), F.lit("bad_station"))
    )
    return weather.withColumn("obs_date", d).withColumn("reason", reason)


def weather_ingest_validate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw weather with its declared schema, quarantine invalid records and write the valid ones by file.

    Valid rows (a real date from 2009-01-01 to 2018-12-31 and a six-digit station) form a Parquet table partitioned
    by ``src_year`` with ``obs_date`` added; the rest form a quarantine table with a reason. Both are written into
    one attempt below ``out_dir`` and then committed with a marker (:mod:`brisa.sources.commits`): a rerun on
    the same rows finds the committed tables and writes nothing, new rows get tables of their own, and an uncommitted attempt is never read, so no
    row is ever written twice and nothing is deleted. Each write scans the input itself (the checks are cheap
    column arithmetic) instead of caching the whole table.
    """
    out_dir = out_dir or fresh_dir(spark, "weather_ingest")
    key = commits.content_key("ingest", read_weather(spark, base_dir))
    if not commits.is_committed(spark, out_dir, key):
        attempt = commits.new_attempt()
        checked = _validity(read_weather(spark, base_dir))
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        write_table(valid, commits.part_path(out_dir, "valid", key, attempt), ["src_year"])
        rejected = checked.where(F.col("reason").isNotNull()).drop("obs_date")
        write_table(rejected, commits.part_path(out_dir, "quarantine", key, attempt))
        commits.commit(spark, out_dir, key, attempt)
    back = spark.read.parquet(ingest_table(spark, out_dir, "valid", key))
    return back.select(*WEATHER_COLUMNS, "obs_date")


def ingest_table(spark: SparkSession, out_dir: str, part: str, key: str) -> str:
    """Folder of the ``valid`` or ``quarantine`` table that :func:`weather_ingest_validate` committed for an input's key."""
    return commits.part_path(out_dir, part, key, commits.attempt_of(spark, out_dir, key))


_VALID_DATE_SQL = (
    "try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL AND length(CAST(YEARMODA AS VARCHAR)) = 8 "
    "AND YEARMODA BETWEEN 20090101 AND 20181231"
)

WEATHER_INGEST_VALIDATE_SQL = f"""
SELECT *, CAST(strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') AS DATE) AS obs_date FROM weather_raw
WHERE {_VALID_DATE_SQL} AND STNCDE BETWEEN 100000 AND 999999
"""


def weather_drop_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct full weather record; corrections and late copies that differ are all kept."""
    return drop_repeats(read_weather(spark, base_dir))


WEATHER_DROP_REPEATS_SQL = "SELECT DISTINCT * FROM weather_raw"


# --- yearly CSV files ----------------------------------------------------------------------------------------------


def export_yearly_csv(weather: DataFrame, out_dir: str) -> list[int]:
    """Write one header CSV folder per yearly file (``<out>/src_year=<year>``); return the years written."""
    years = sorted(r["src_year"] for r in weather.select("src_year").distinct().collect())
    write_csv(weather, out_dir, partition_by="src_year")
    return years


def read_yearly_csv_text(spark: SparkSession, out_dir: str, years: list[int]) -> DataFrame:
    """Read yearly CSV folders back with every column as text, then parse each measure leniently.

    Malformed numbers become null instead of failing the read; declared types are restored column by column.
    """
    template = out_dir + "/src_year={year}"
    text = unmark_text(read_years(spark, template, min(years), max(years), options=CSV_OPTIONS, years=years))
    typed = []
    for field in WEATHER_SCHEMA.fields:
        if field.name == "src_year":
            typed.append(F.col("src_year"))
        elif isinstance(field.dataType, T.DoubleType):
            typed.append(numeric(field.name).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            typed.append(F.col(field.name))
        else:
            typed.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return text.select(*typed)


def yearly_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the weather records as one header CSV per yearly file and read the years back as one typed table."""
    out_dir = out_dir or fresh_dir(spark, "yearly_csv")
    years = export_yearly_csv(read_weather(spark, base_dir), out_dir)
    if not years:
        return spark.createDataFrame([], WEATHER_SCHEMA)
    return read_yearly_csv_text(spark, out_dir, years)


YEARLY_CSV_ROUND_TRIP_SQL = "SELECT * FROM weather_raw"

# The 20 earliest rows of the daily rainfall report, as Spark SQL over the named weather table.
RAINFALL_PREVIEW_QUERY = """
SELECT src_year, YEARMODA, sum(PRCP) AS total_prcp, count(*) AS rows
FROM {weather}
WHERE src_year BETWEEN 2014 AND 2018 AND PRCP IS NOT NULL AND PRCP <> 99.99 AND PRCP > 0
GROUP BY src_year, YEARMODA
ORDER BY YEARMODA, src_year
LIMIT 20
"""


def rainfall_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 days of the 2014-2018 daily rainfall report, in day order (a preview of the report)."""
    weather = read_weather(spark, base_dir).select("src_year", "YEARMODA", "PRCP")
    return sql(spark, RAINFALL_PREVIEW_QUERY, weather=weather)


RAINFALL_PREVIEW_SQL = RAINFALL_PREVIEW_QUERY.replace("{weather}", "weather_raw")
