import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from brisa.operators import curves
from brisa.plans import metric_queries


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "score double, label int")


def test_curves_golden(spark):
    # Made-up scores and labels for the test.
    scored = _scored(spark, [(0.9, 1), (0.8, 0), (0.8, 1), (0.1, 0)])
    cum = curves.cumulative_scores(scored)
    roc = [(r["fpr"], r["tpr"]) for r in curves.roc_points(cum).orderBy("point").collect()]
    assert roc == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0), (1.0, 1.0)]
    pr = [v for r in curves.pr_points(cum).orderBy("point").collect() for v in (r["recall"], r["precision"])]
    assert pr == pytest.approx([0, 1, 0.5, 1, 1, 2 / 3, 1, 0.5])
    roc_auc, pr_auc = curves.areas(cum)
    assert roc_auc == pytest.approx(0.875)
    assert pr_auc == pytest.approx(11 / 12)


def test_curves_with_one_class(spark):
    cum = curves.cumulative_scores(_scored(spark, [(0.3, 1), (0.2, 1)]))
    assert curves.roc_points(cum).count() == 0
    assert curves.areas(cum)[0] is None
    assert curves.pr_points(cum).count() == 3


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_areas_match_mllib_and_do_not_depend_on_ranges(spark, ranges):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 3000)
    scores = np.round(rng.random(3000) * 0.6 + labels * 0.3, 2)
    scored = _scored(spark, [(float(s), int(y)) for s, y in zip(scores, labels)])
    roc_auc, pr_auc = curves.areas(curves.cumulative_scores(scored, ranges=ranges))
    framed = scored.select(F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", numBins=0)
    assert roc_auc == pytest.approx(ev.evaluate(framed, {ev.metricName: "areaUnderROC"}), rel=1e-9)
    assert pr_auc == pytest.approx(ev.evaluate(framed, {ev.metricName: "areaUnderPR"}), rel=1e-9)


def test_roc_points_are_monotone_and_numbered(spark, sf_mid):
    pts = metric_queries.roc_curve(spark, sf_mid).orderBy("point").collect()
    assert [r["point"] for r in pts] == list(range(len(pts)))
    fpr = [r["fpr"] for r in pts]
    tpr = [r["tpr"] for r in pts]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)


def test_confusion_laws(spark, odd):
    c = metric_queries.confusion_counts(spark, odd).first()
    assert c["tp"] + c["tn"] + c["fp"] + c["fn"] == c["total"] == c["correct"] + c["wrong"]
    assert c["pred_pos"] == c["tp"] + c["fp"]


def test_silhouette_matches_brute_force_on_odd_rows(spark, odd):
    pdf = metric_queries.clustered_rows(spark, odd).toPandas()
    x = pdf[["TEMP", "PRCP"]].to_numpy()
    c = pdf["cluster"].to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = c == c[i]
        n = own.sum()
        if n == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = metric_queries.silhouette(spark, odd).first()
    assert got["silhouette"] == pytest.approx(float(np.mean(s)), rel=1e-9)
    assert got["rows"] == len(x)
