import tempfile

import pytest
from pyspark.sql import functions as F

from brisa.operators import relational, sketches
from brisa.sources import commits, fs
from brisa.sources.tables import spread


def test_add_and_keep_computes_once_and_filters(spark):
    # Made-up route lines for the test.
    df = spark.createDataFrame([("a,b",), ("nocomma",), (",x",)], "line string")
    out = relational.add_and_keep(
        df, {"head": F.substring_index("line", ",", 1)}, lambda r: F.instr(r["line"], ",") > 0
    ).collect()
    assert sorted((r["line"], r["head"]) for r in out) == [(",x", ""), ("a,b", "a")]
    plan = relational.add_and_keep(
        df, {"head": F.substring_index("line", ",", 1)}, lambda r: F.length(r["head"]) > 0
    ).where(F.col("head") != "z")._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan
    assert plan.count("substring_index") == 1


def test_spread_only_when_under_partitioned(spark):
    one = spark.range(10).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2


def test_bucketed_distinct_counts(spark):
    assert sketches.buckets_for(0.005) == 64
    df = spark.range(200_000).select((F.col("id") % 50_000).alias("v"), (F.col("id") % 2).alias("g"))
    got = {r["g"]: r for r in sketches.approx_distinct(df, "v", ["g"], total="n").collect()}
    for g in (0, 1):
        assert got[g]["distinct"] == pytest.approx(25_000, rel=0.02)
        assert got[g]["n"] == 100_000
    overall = sketches.approx_distinct(df, "v").first()["distinct"]
    assert overall == pytest.approx(50_000, rel=0.02)


def test_commit_markers_are_write_once(spark):
    root = tempfile.mkdtemp(prefix="brisa-commit-")
    assert not commits.is_committed(spark, root, "k")
    commits.commit(spark, root, "k", "a1")
    assert commits.is_committed(spark, root, "k")
    assert commits.attempt_of(spark, root, "k") == "a1"
    with pytest.raises(Exception):
        commits.commit(spark, root, "k", "a2")
    assert commits.committed(spark, root) == {"k": "a1"}
    assert commits.committed_paths(spark, root, "data") == [f"{root}/data/k-a1"]
    assert fs.list_names(spark, f"{root}/missing") == []
