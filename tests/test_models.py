import math

import pytest
from pyspark.sql import functions as F

from brisa.operators import models
from brisa.plans import model_queries, weather_jobs


def test_bayes_yearly_laws(spark, sf_mid):
    out = model_queries.bayes_yearly_job(spark, sf_mid).collect()
    assert len(out) == 10
    for r in out:
        total = r["train_rows"] + r["test_rows"]
        assert 0 <= r["train_accuracy"] <= 1 and 0 <= r["test_accuracy"] <= 1
        if total >= 1000:
            assert 0.65 <= r["train_rows"] / total <= 0.75


def test_bayes_parameters_sum_to_one(spark, odd):
    params = model_queries.bayes_model_parameters(spark, odd)
    sums = params.groupBy("src_year", "label").agg(F.sum(F.exp("log_theta")).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_logistic_golden(spark):
    # Made-up observations for the test.
    rows = [(0.0, 0), (0.0, 0), (0.0, 0), (0.0, 1), (1.0, 0), (1.0, 1), (1.0, 1), (1.0, 1)]
    df = spark.createDataFrame(rows, "x double, R int")
    model = models.fit_logistic(df, ["x"]).stages[-1]
    assert model.intercept == pytest.approx(-math.log(3), abs=1e-4)
    # Label index 1 is the rarer value; here both are equally frequent, so index 1 is R = 1 (alphabetical tie).
    assert model.coefficients[0] == pytest.approx(2 * math.log(3), abs=1e-4)


def test_kmeans_golden(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (12.0,)], "x double")
    _, model = models.fit_kmeans(df, ["x"], k=2)
    assert sorted(c[0] for c in model.clusterCenters()) == pytest.approx([1.0, 11.0])


def test_classifiers_beat_majority_and_auc_floor(spark, sf_mid):
    for job in (model_queries.logistic_rain_job, model_queries.forest_rain_job):
        r = job(spark, sf_mid).first()
        assert r["tp"] + r["tn"] + r["fp"] + r["fn"] == r["total"] == r["correct"] + r["wrong"]
        majority = max(r["tp"] + r["fn"], r["tn"] + r["fp"]) / r["total"]
        assert r["accuracy"] > majority
        assert r["roc_auc"] > 0.75


def test_forest_nodes_structure(spark, sf_mid):
    nodes = model_queries.forest_nodes(spark, sf_mid).collect()
    assert {n["tree"] for n in nodes} == set(range(10))
    assert max(n["depth"] for n in nodes) <= 5
    children = {}
    for n in nodes:
        if n["parent"] is not None:
            children.setdefault((n["tree"], n["parent"]), []).append(n)
    for n in nodes:
        kids = children.get((n["tree"], n["node"]), [])
        assert len(kids) == (0 if n["is_leaf"] else 2)
        if not n["is_leaf"]:
            assert n["feature"] is not None and (n["threshold"] is not None or n["categories"] is not None)


def test_kmeans_job_laws(spark, sf_mid):
    out = model_queries.kmeans_weather_job(spark, sf_mid).collect()
    cleaned = weather_jobs.weather_clean_job(spark, sf_mid).where("split = 'train'")
    assert sum(r["train_rows"] for r in out) == cleaned.dropna(subset=models.KMEANS_FEATURES).count()
    assignments = model_queries.kmeans_assignments(spark, sf_mid).limit(50).collect()
    assert all(0 <= a["cluster"] < 6 for a in assignments)


def test_feature_index_orders_zero_first(spark, sf_mid):
    rows = {r["feature"]: r for r in model_queries.feature_index(spark, sf_mid).collect()}
    th = rows["Th"]
    assert th["categorical"] and th["categories"][0] == 0.0
    assert th["categories"][1:] == sorted(th["categories"][1:])
    assert not rows["TEMP"]["categorical"] and rows["TEMP"]["categories"] is None


def test_indexing_helpers_round_trip(spark):
    # Made-up rain flags and readings for the test.
    df = spark.createDataFrame([(0, 1.0, 5.0), (1, 0.0, 7.0), (0, 2.0, 5.0), (0, 0.0, 6.0)], "R int, a double, b double")
    indexer = models.fit_label_index(df)
    assert indexer.labels == ["0", "1"]
    labelled = indexer.transform(df)
    decoded = models.decode_labels(labelled, indexer.labels, "label", "back")
    assert decoded.where(F.col("back") != F.col("R").cast("string")).count() == 0
    vec = models.assemble(df, ["a", "b"])
    fi = models.fit_feature_index(vec, max_categories=3)
    assert sorted(fi.categoryMaps) == [0, 1]
    assert fi.categoryMaps[0][0.0] == 0
