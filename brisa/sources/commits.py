"""Write-once outputs with commit markers, so reruns and replays never delete or duplicate anything.

An output is written into a fresh attempt folder ``<root>/<part>/<key>-<attempt>``; after all its parts are
complete, a marker ``<root>/_commits/<key>`` holding the attempt id is created (markers are created once and never
replaced). Readers use only committed attempts. A rerun finds the marker of ``key`` and skips the work; an attempt
that failed before its marker is never read and is left in place (nothing is removed).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.sources import fs


def content_key(name: str, rows: DataFrame) -> str:
    """A key for work on exactly these rows in any order, so a rerun finds it again and new input gets a new one."""
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, total = rows.agg(F.count(F.lit(1)), content).first()
    return f"{name}-{n}-{total or 0}"


def is_committed(spark: SparkSession, root: str, key: str) -> bool:
    return fs.exists(spark, f"{root}/_commits/{key}")


def attempt_of(spark: SparkSession, root: str, key: str) -> str:
    return fs.read_text(spark, f"{root}/_commits/{key}").strip()


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """``key -> attempt`` for every committed key under ``root``."""
    return {key: attempt_of(spark, root, key) for key in fs.list_names(spark, f"{root}/_commits")}


def new_attempt() -> str:
    return uuid.uuid4().hex


def part_path(root: str, part: str, key: str, attempt: str) -> str:
    return f"{root}/{part}/{key}-{attempt}"


def commit(spark: SparkSession, root: str, key: str, attempt: str) -> None:
    fs.write_marker(spark, f"{root}/_commits/{key}", attempt)


def committed_paths(spark: SparkSession, root: str, part: str) -> list[str]:
    """Folders of ``part`` of every committed key, in key order."""
    done = committed(spark, root)
    return [part_path(root, part, key, attempt) for key, attempt in sorted(done.items())]
