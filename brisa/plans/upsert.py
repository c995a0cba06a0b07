"""Station-day table kept by merging yearly files in order, latest-loaded record wins (insert or replace).

The table is stored by observation year. Layout under the table folder:

* ``versions/<k>-<attempt>/obs_year=<y>/``: the rows of year ``y`` rewritten by the k-th merge, as Parquet;
* ``_commits/<k>-<src_year>``: a marker created once after version ``k`` is complete, holding its manifest, the
  folder of every observation year of the table as of version ``k``.

A yearly file mostly describes its own year (plus late rows of the previous December), so a merge reads and rewrites
only the years its rows touch and the manifest keeps pointing at the older folders of the other years: the work of
one merge follows the size of the touched years, not of the whole table. Within a touched year, the union of the
held rows and the file's rows keeps, per (STNCDE, YEARMODA), the row with the greatest ``ingested_at`` (ties settled
by the other values, so the pick never changes between runs).

A stopped run resumes with the first file without a commit marker; a file that has gained or changed rows since its merge
is merged again; a version left half-written by a failed attempt
is never read and is left in place; merging a file again changes nothing. Nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brisa.functions.weather import period_date
from brisa.operators.dedupe import KEY, latest_per_key
from brisa.session import fresh_dir
from brisa.sources import commits, fs
from brisa.sources.tables import WEATHER_COLUMNS, WEATHER_SCHEMA, read_weather


@dataclass
class Commit:
    version: int
    src_year: int
    manifest: dict[int, str] = field(default_factory=dict)  # observation year -> folder of its rows
    state: list = field(default_factory=list)  # what was merged: rows and content hash by observation year


def committed(spark: SparkSession, table_dir: str) -> list[Commit]:
    """Every committed merge, in version order."""
    out = []
    for name in fs.list_names(spark, f"{table_dir}/_commits"):
        version, _, year = name.partition("-")
        if version.isdigit() and year.isdigit():
            log = json.loads(fs.read_text(spark, f"{table_dir}/_commits/{name}"))
            folders = {int(y): f"{table_dir}/{p}" for y, p in log["folders"].items()}
            out.append(Commit(int(version), int(year), folders, log["state"]))
    return sorted(out, key=lambda c: c.version)


@dataclass(frozen=True)
class Content:
    """What a table of station-days holds: its columns, and how the rows of a yearly file join the held ones."""

    schema: T.StructType
    merge: Callable[[DataFrame, DataFrame], DataFrame]


def _latest(held: DataFrame, rows: DataFrame) -> DataFrame:
    return latest_per_key(held.unionByName(rows), KEY, "ingested_at").select(*WEATHER_COLUMNS)


LATEST = Content(WEATHER_SCHEMA, _latest)


def _read(spark: SparkSession, folders: list[str], content: Content) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], content.schema)
    return spark.read.schema(content.schema).parquet(*folders)


def current_table(spark: SparkSession, table_dir: str, done: list[Commit] | None = None, content: Content = LATEST) -> DataFrame:
    """The table as of the last committed merge (empty before the first)."""
    done = committed(spark, table_dir) if done is None else done
    return _read(spark, [done[-1].manifest[y] for y in sorted(done[-1].manifest)] if done else [], content)


def _obs_year() -> F.Column:
    return F.floor(F.col("YEARMODA") / 10000).cast("int")


def contents(rows: DataFrame) -> dict[int, list]:
    """By yearly file, its observation years with their row counts and a hash of their rows, in one small grouped job."""
    content = F.sum(F.xxhash64(*WEATHER_COLUMNS).cast("decimal(38,0)")).cast("string")
    found: dict[int, list] = {}
    for r in rows.groupBy("src_year", _obs_year().alias("y")).agg(F.count(F.lit(1)).alias("n"), content.alias("content")).collect():
        found.setdefault(r["src_year"], []).append([r["y"], r["n"], r["content"]])
    return {year: sorted(years) for year, years in found.items()}


def merge_file(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    src_year: int,
    done: list[Commit] | None = None,
    state: list | None = None,
    content: Content = LATEST,
) -> list[Commit]:
    """Upsert one file's rows into the table and commit; returns the commit log including the new merge.

    ``state`` is what :func:`contents` says about the file, when already known.
    """
    done = committed(spark, table_dir) if done is None else done
    version = (done[-1].version + 1) if done else 1
    manifest = dict(done[-1].manifest) if done else {}
    rows = rows.select(*WEATHER_COLUMNS)
    state = contents(rows).get(src_year, []) if state is None else state
    touched = [year for year, _, _ in state]
    merged = content.merge(_read(spark, [manifest[y] for y in touched if y in manifest], content), rows)
    attempt = commits.new_attempt()
    folder = f"versions/{version}-{attempt}"
    merged.withColumn("obs_year", _obs_year()).write.partitionBy("obs_year").parquet(f"{table_dir}/{folder}")
    for y in touched:
        manifest[y] = f"{table_dir}/{folder}/obs_year={y}"
    relative = {str(y): p[len(table_dir) + 1:] for y, p in sorted(manifest.items())}
    fs.write_marker(spark, f"{table_dir}/_commits/{version}-{src_year}", json.dumps({"folders": relative, "state": state}))
    return [*done, Commit(version, src_year, manifest, state)]


def upsert_files(spark: SparkSession, weather: DataFrame, table_dir: str, content: Content = LATEST) -> DataFrame:
    """Merge every yearly file of ``weather`` that is new or has changed, in ascending ``src_year`` order; return the table.

    Rows whose YEARMODA is not a real date from 2009-01-01 to 2018-12-31 are not merged. The commit log is read
    once at the start; this run's own commits are appended to it as they are written.
    """
    valid = weather.where(period_date("YEARMODA").isNotNull())
    states = contents(valid)
    done = committed(spark, table_dir)
    merged = {c.src_year: c.state for c in done}
    waiting = [year for year in sorted(states) if merged.get(year) != states[year]]
    if waiting:
        # The files to merge are laid out by year once, so that each merge reads its own rows only.
        staged = f"{table_dir}/staged/{commits.new_attempt()}"
        valid.where(F.col("src_year").isin(waiting)).withColumn("file", F.col("src_year")).write.partitionBy("file").parquet(staged)
    for year in waiting:
        rows = spark.read.schema(WEATHER_SCHEMA).parquet(f"{staged}/file={year}")
        done = merge_file(spark, table_dir, rows, year, done, states[year], content)
    return current_table(spark, table_dir, done, content)


def station_day_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station-day table after merging all yearly files of ``weather_raw`` in order."""
    out_dir = out_dir or fresh_dir(spark, "station_day")
    return upsert_files(spark, read_weather(spark, base_dir), out_dir)


def _upsert_sql() -> str:
    from brisa.plans.weather_reports import CURRENT_ROWS_SQL

    return CURRENT_ROWS_SQL + " SELECT * EXCLUDE (obs_date) FROM cur"


STATION_DAY_UPSERT_SQL = _upsert_sql()


def station_day_upsert_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yearly file, in merge order: station-days it inserts, replaces, or leaves unchanged, and its rows.

    Computed from the files alone in one pass: the best record of each (station-day, file) under the upsert's
    order, then, within each station-day, a running maximum over the earlier files. A file's record inserts when no
    earlier file has the station-day, replaces when it ranks above every earlier record, and is unchanged
    otherwise. Each window partition is one station-day, so it holds at most one row per file.
    """
    valid = read_weather(spark, base_dir).where(period_date("YEARMODA").isNotNull())
    order = F.struct("ingested_at", *[c for c in WEATHER_COLUMNS if c not in ("STNCDE", "YEARMODA", "ingested_at")])
    per_file = valid.groupBy("STNCDE", "YEARMODA", "src_year").agg(
        F.max(order).alias("best"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("STNCDE", "YEARMODA").orderBy("src_year").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("best").over(earlier)
    outcome = F.when(prev.isNull(), "inserted").when(F.col("best") > prev, "replaced").otherwise("unchanged")
    marked = per_file.withColumn("outcome", outcome)
    return marked.groupBy("src_year").agg(
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "replaced").alias("replaced"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
        F.sum("rows").alias("rows"),
    )


def _changes_sql() -> str:
    from brisa.plans.weather_jobs import _VALID_DATE_SQL

    rest = [c for c in WEATHER_COLUMNS if c not in ("STNCDE", "YEARMODA", "ingested_at")]
    order = ", ".join(["ingested_at"] + [f'"{c}" NULLS FIRST' for c in rest])
    return f"""
WITH v AS (SELECT * FROM weather_raw WHERE {_VALID_DATE_SQL}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY STNCDE, YEARMODA ORDER BY {order}) AS rk FROM v),
f AS (SELECT STNCDE, YEARMODA, src_year, max(rk) AS best, count(*) AS rows FROM r GROUP BY STNCDE, YEARMODA, src_year),
p AS (SELECT *, max(best) OVER (PARTITION BY STNCDE, YEARMODA ORDER BY src_year
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM f)
SELECT src_year, count(*) FILTER (WHERE prev IS NULL) AS inserted,
       count(*) FILTER (WHERE prev IS NOT NULL AND best > prev) AS replaced,
       count(*) FILTER (WHERE prev IS NOT NULL AND best <= prev) AS unchanged,
       CAST(sum(rows) AS BIGINT) AS rows
FROM p GROUP BY src_year
"""


STATION_DAY_UPSERT_CHANGES_SQL = _changes_sql()
