"""Stated laws of the model queries, which have no fixed output."""

import pytest
from pyspark.sql import functions as F

from brisa.operators import models
from brisa.operators.cleaning import clean_weather
from brisa.operators.dedupe import current_rows
from brisa.plans import model_queries, weather_reports
from brisa.sources.tables import read_weather


def _majority_share(rows):
    n = len(rows)
    ones = sum(1 for r in rows if r["label"] == 1.0)
    return max(ones, n - ones) / n


def test_logistic_predictions_laws(spark, sf_mid):
    rows = model_queries.logistic_predictions(spark, sf_mid).collect()
    _, test = model_queries.train_test(spark, sf_mid, models.LOGISTIC_FEATURES)
    assert len(rows) == test.count()
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    acc = sum(1 for r in rows if r["prediction"] == r["label"]) / len(rows)
    assert acc > _majority_share(rows)


def test_identical_features_get_identical_probabilities(spark, sf_mid):
    _, test = model_queries.train_test(spark, sf_mid, models.LOGISTIC_FEATURES)
    twice = test.unionByName(test)
    train, _ = model_queries.train_test(spark, sf_mid, models.LOGISTIC_FEATURES)
    scored = models.score(models.fit_logistic(train), twice)
    spread = scored.groupBy(*models.LOGISTIC_FEATURES).agg((F.max("probability") - F.min("probability")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == 0.0


def test_forest_predictions_decode_consistently(spark, sf_mid):
    rows = model_queries.forest_predictions(spark, sf_mid).collect()
    mapping = {}
    for r in rows:
        mapping.setdefault(r["label"], set()).add(str(r["R"]))
    decoded = {}
    for r in rows:
        decoded.setdefault(r["prediction"], set()).add(r["predicted_r"])
    for index, values in decoded.items():
        assert len(values) == 1
        if index in mapping:
            assert values == mapping[index]
    acc = sum(1 for r in rows if r["prediction"] == r["label"]) / len(rows)
    assert acc > _majority_share(rows)


def test_tree_dump_names_every_tree(spark, sf_small):
    lines = [r["text"] for r in model_queries.forest_tree_text_dump(spark, sf_small).orderBy("line_no").collect()]
    assert "numTrees=10" in lines[0]
    assert sum(1 for line in lines if line.strip().startswith("Tree ")) == 10


def test_bayes_predictions_laws(spark, sf_mid):
    out = model_queries.bayes_predictions(spark, sf_mid).collect()
    yearly = {r["src_year"]: r for r in model_queries.bayes_yearly_job(spark, sf_mid).collect()}
    for r in out:
        assert r["count"] == yearly[r["src_year"]]["test_rows"]
        assert r["min"] in (0.0, 1.0) and r["max"] in (0.0, 1.0)


def test_model_comparison_laws(spark, sf_mid):
    rows = {r["model"]: r for r in model_queries.rain_model_comparison(spark, sf_mid).collect()}
    assert set(rows) == {"logistic", "forest", "bayes"}
    for r in rows.values():
        for v in (r["accuracy"], r["roc_auc"], r["pr_auc"]):
            assert 0.0 <= v <= 1.0
    assert rows["logistic"]["test_rows"] == rows["forest"]["test_rows"]


def test_drift_counts_are_exact(spark, sf_mid):
    weather = read_weather(spark, sf_mid).where(F.col("src_year").between(2009, 2018))
    cleaned = models.complete_rows(clean_weather(weather, keep=["src_year"]), [*models.LOGISTIC_FEATURES, "R"])
    per_year = {r["src_year"]: r["count"] for r in cleaned.groupBy("src_year").count().collect()}
    for r in model_queries.yearly_rain_model_drift(spark, sf_mid).collect():
        assert r["train_rows"] == per_year.get(r["test_year"] - 1, 0)
        assert r["test_rows"] == per_year.get(r["test_year"], 0)
        assert r["accuracy"] is None or 0.0 <= r["accuracy"] <= 1.0


def test_kmeans_cost_and_profile_laws(spark, sf_small):
    costs = model_queries.kmeans_cost_by_k(spark, sf_small).collect()
    train, _ = model_queries.train_test(spark, sf_small, models.KMEANS_FEATURES)
    feats = models.KMEANS_FEATURES
    stats = train.agg(*[F.var_pop(c).alias(c) for c in feats], F.count(F.lit(1)).alias("n")).first()
    one_cluster = sum(stats[c] for c in feats) * stats["n"]
    assert {r["k"] for r in costs} == set(range(2, 11))
    for r in costs:
        assert r["rows"] == stats["n"]
        assert 0.0 <= r["cost"] <= one_cluster * (1 + 1e-9)
    profile = model_queries.kmeans_cluster_profile(spark, sf_small).collect()
    assert sum(r["rows"] for r in profile) == stats["n"]
    assert all(0.0 <= r["rain_share"] <= 1.0 and r["first_day"] <= r["last_day"] for r in profile)


def test_station_quartiles_within_allowance(spark, sf_mid):
    cur = current_rows(read_weather(spark, sf_mid), ["TEMP"]).where(F.col("TEMP").isNotNull())
    values = {}
    for r in cur.select("STNCDE", "TEMP").collect():
        values.setdefault(r["STNCDE"], []).append(r["TEMP"])
    for r in weather_reports.station_temp_median_approx(spark, sf_mid).collect():
        vals = values[r["STNCDE"]]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            assert v in vals
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n


@pytest.mark.parametrize("fn", ["heat_wave_runs", "cold_spell_runs"])
def test_runs_are_long_enough_and_consecutive(spark, odd, fn):
    rows = getattr(weather_reports, fn)(spark, odd).collect()
    for r in rows:
        assert r["days"] >= 3
        assert (r["end_day"] - r["start_day"]).days + 1 == r["days"]
