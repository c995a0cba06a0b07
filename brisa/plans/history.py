"""Every version of each station-day, with the time span in which it was current.

The history is a table of its own, kept by observation year and brought up to date file by file like the table of latest
records (:mod:`brisa.plans.upsert`). A record that only confirms the one before it is stored too, without a version number:
a file that comes in late may put another record between the two, which makes the confirming one a version.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.operators.dedupe import KEY
from brisa.plans.upsert import Content, current_table, upsert_files
from brisa.plans.weather_jobs import _VALID_DATE_SQL
from brisa.session import fresh_dir
from brisa.sources.tables import WEATHER_FLAGS, WEATHER_MEASURES, WEATHER_SCHEMA, read_weather

VALUES = [*WEATHER_MEASURES, *WEATHER_FLAGS, "FRSHTT"]
HISTORY_SCHEMA = T.StructType(
    [WEATHER_SCHEMA[c] for c in KEY]
    + [T.StructField("version", T.IntegerType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
    + [WEATHER_SCHEMA[c] for c in VALUES]
)


def merge_records(held: DataFrame, rows: DataFrame) -> DataFrame:
    """The records of ``held`` and of ``rows``, numbered anew.

    Rows loaded at the same moment for one station-day are one record, which takes the largest value of each column. A window
    holds the records of one station-day, as many as it was delivered at different times.
    """
    loaded = rows.select(*KEY, F.col("ingested_at").alias("valid_from"), *VALUES)
    records = held.select(loaded.columns).unionByName(loaded).groupBy(*KEY, "valid_from").agg(*[F.max(c).alias(c) for c in VALUES])
    day = Window.partitionBy(*KEY).orderBy("valid_from")
    values = F.struct(*VALUES)
    records = records.withColumn("new", ~values.eqNullSafe(F.lag(values).over(day)))
    later = day.rowsBetween(1, Window.unboundedFollowing)
    return records.withColumns(
        {
            "version": F.when(F.col("new"), F.count_if("new").over(day).cast("int")),
            "valid_to": F.when(F.col("new"), F.min(F.when(F.col("new"), F.col("valid_from"))).over(later)),
        }
    ).select(HISTORY_SCHEMA.names)


HISTORY = Content(HISTORY_SCHEMA, merge_records)


def update_history(spark: SparkSession, weather: DataFrame, table_dir: str) -> DataFrame:
    """Bring the written history up to date with the yearly files of ``weather`` that are new or have changed; returns it."""
    return upsert_files(spark, weather, table_dir, HISTORY).where("version IS NOT NULL")


def station_days_at(spark: SparkSession, table_dir: str, moment: datetime.datetime) -> DataFrame:
    """All station-days as they stood at ``moment``, restored from the written history."""
    current = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    rows = current_table(spark, table_dir, content=HISTORY).where("version IS NOT NULL").where(current)
    return rows.select(*KEY, *VALUES)


def station_day_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history after all yearly files of the weather table, one row per version of a station-day."""
    return update_history(spark, read_weather(spark, base_dir), out_dir or fresh_dir(spark, "station-day-history"))


STATION_DAY_HISTORY_SQL = f"""
WITH r AS (
  SELECT STNCDE, YEARMODA, ingested_at AS valid_from, {", ".join(f'max("{c}") AS "{c}"' for c in VALUES)}
  FROM weather_raw WHERE {_VALID_DATE_SQL} GROUP BY ALL
), v AS (
  SELECT *, CAST(row({", ".join(f'"{c}"' for c in VALUES)}) AS VARCHAR) AS content FROM r
), n AS (
  SELECT * FROM v QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY STNCDE, YEARMODA ORDER BY valid_from)
)
SELECT STNCDE, YEARMODA, CAST(row_number() OVER w AS INT) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
  {", ".join(f'"{c}"' for c in VALUES)}
FROM n WINDOW w AS (PARTITION BY STNCDE, YEARMODA ORDER BY valid_from)
"""
