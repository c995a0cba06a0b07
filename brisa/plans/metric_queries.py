"""Evaluation queries over a rule-based rain prediction, so the metrics can be checked without a fitted model.

The scored rows are the current station-day records with a rain flag and a measured precipitation: the label is the
rain flag R, the score is PRCP and the prediction is 1 when PRCP exceeds 0.5. The clustered rows use (TEMP, PRCP)
as the point and floor((TEMP + 10) / 21) as the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.weather import SENTINELS, is_measured
from brisa.operators import curves, metrics
from brisa.operators.dedupe import current_rows
from brisa.plans.weather_reports import CURRENT_ROWS_SQL
from brisa.sources.tables import read_weather

PREDICT_ABOVE = 0.5


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``year, label, score, prediction`` of the rule-based rain prediction."""
    cur = current_rows(read_weather(spark, base_dir), ["R", "PRCP"])
    cur = cur.where(F.col("R").isNotNull() & is_measured("PRCP", SENTINELS["PRCP"]))
    return cur.select(
        F.year("obs_date").alias("year"),
        F.col("R").alias("label"),
        F.col("PRCP").alias("score"),
        F.when(F.col("PRCP") > PREDICT_ABOVE, 1).otherwise(0).alias("prediction"),
    )


SCORED_SQL = CURRENT_ROWS_SQL + """
, sc AS (SELECT CAST(year(obs_date) AS INT) AS year, R AS label, PRCP AS score,
                CASE WHEN PRCP > 0.5 THEN 1 ELSE 0 END AS prediction
         FROM cur WHERE R IS NOT NULL AND PRCP IS NOT NULL AND PRCP <> 99.99)
"""


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine confusion counts of the rule-based rain prediction."""
    return metrics.confusion(scored_rows(spark, base_dir))


CONFUSION_COUNTS_SQL = SCORED_SQL + """
SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS correct,
  count(*) FILTER (WHERE label <> prediction) AS wrong, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, count(*) FILTER (WHERE prediction = 1) AS pred_pos,
  count(*) FILTER (WHERE prediction = 0) AS pred_neg
FROM sc
"""


def accuracy_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and error per year, plus one overall row with a null year.

    The overall row is added up from the per-year rows, so the scored table is aggregated once.
    """
    scored = scored_rows(spark, base_dir).withColumn("hit", (F.col("label") == F.col("prediction")).cast("long"))
    per_year = scored.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), F.sum("hit").alias("hits"))
    per_year = per_year.persist()
    overall = per_year.agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).where(F.col("rows") > 0)
    both = per_year.unionByName(overall.withColumn("year", F.lit(None).cast("int")))
    acc = F.col("hits") / F.col("rows")
    return both.select(
        "year", F.col("rows").cast("bigint").alias("rows"), acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error")
    )


ACCURACY_ERROR_SQL = SCORED_SQL + """
SELECT year, count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
  1 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM sc GROUP BY GROUPING SETS ((year), ())
"""


def _cumulative(spark: SparkSession, base_dir: str) -> curves.CumulativeScores:
    return curves.cumulative_scores(scored_rows(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC curve of the precipitation score against the rain flag."""
    return curves.roc_points(_cumulative(spark, base_dir))


_POINTS_SQL = SCORED_SQL + """
, d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM sc GROUP BY score),
c AS (SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INT) AS point, score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM d),
t AS (SELECT sum(pos) AS p, sum(neg) AS n, count(*) AS m FROM d)
"""

ROC_CURVE_SQL = _POINTS_SQL + """
SELECT point, threshold, fpr, tpr FROM (
  SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
  UNION ALL SELECT point, score, fp / n, tp / p FROM c, t
  UNION ALL SELECT CAST(m + 1 AS INT), NULL, 1.0, 1.0 FROM t) , t WHERE t.p > 0 AND t.n > 0
"""


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact precision-recall curve of the precipitation score against the rain flag."""
    return curves.pr_points(_cumulative(spark, base_dir))


PR_CURVE_SQL = _POINTS_SQL + """
SELECT point, threshold, recall, precision FROM (
  SELECT point, score AS threshold, tp / p AS recall, tp / (tp + fp) AS precision FROM c, t
  UNION ALL SELECT 0, NULL, 0.0, tp / (tp + fp) FROM c WHERE point = 1), t WHERE t.p > 0
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve by trapezoids."""
    roc, _ = curves.areas(_cumulative(spark, base_dir))
    return spark.createDataFrame([(roc,)], "roc_auc double")


ROC_AUC_SQL = _POINTS_SQL + """
SELECT CASE WHEN any_value(t.p) > 0 AND any_value(t.n) > 0
  THEN sum(neg * (2.0 * tp - pos)) / (2.0 * any_value(t.p) * any_value(t.n)) END AS roc_auc FROM c, t
"""


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the precision-recall curve by trapezoids."""
    _, pr = curves.areas(_cumulative(spark, base_dir))
    return spark.createDataFrame([(pr,)], "pr_auc double")


PR_AUC_SQL = _POINTS_SQL + """
SELECT CASE WHEN any_value(t.p) > 0 THEN sum(pos * (tp / (tp + fp) +
  CASE WHEN (tp - pos) + (fp - neg) > 0 THEN (tp - pos) / ((tp - pos) + (fp - neg)) ELSE tp / (tp + fp) END))
  / (2.0 * any_value(t.p)) END AS pr_auc FROM c, t
"""


def prediction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the label and the prediction."""
    return metrics.summarize(scored_rows(spark, base_dir), ["label", "prediction"])


PREDICTION_SUMMARY_SQL = SCORED_SQL + """
SELECT 'label' AS "column", count(label) AS count, avg(label) AS mean, stddev_samp(label) AS stddev,
  min(label)::DOUBLE AS min, max(label)::DOUBLE AS max FROM sc
UNION ALL
SELECT 'prediction', count(prediction), avg(prediction), stddev_samp(prediction), min(prediction)::DOUBLE,
  max(prediction)::DOUBLE FROM sc
"""


def binary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy, error and both exact curve areas in one row."""
    return metrics.binary_report(scored_rows(spark, base_dir))


BINARY_REPORT_SQL = (
    "WITH cc AS (" + CONFUSION_COUNTS_SQL + "), ra AS (" + ROC_AUC_SQL + "), pa AS (" + PR_AUC_SQL + ") "
    "SELECT cc.*, CASE WHEN total > 0 THEN correct / total END AS accuracy, "
    "CASE WHEN total > 0 THEN wrong / total END AS error, roc_auc, pr_auc FROM cc, ra, pa"
)


def clustered_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """``TEMP, PRCP, cluster`` of the rule-based temperature bands."""
    cur = current_rows(read_weather(spark, base_dir), ["TEMP", "PRCP"])
    cur = cur.where(F.col("TEMP").isNotNull() & is_measured("PRCP", SENTINELS["PRCP"]))
    return cur.select("TEMP", "PRCP", F.floor((F.col("TEMP") + 10) / 21).alias("cluster"))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette of the temperature bands over (TEMP, PRCP), with squared Euclidean distance."""
    return metrics.silhouette(clustered_rows(spark, base_dir), ["TEMP", "PRCP"], "cluster")


SILHOUETTE_SQL = CURRENT_ROWS_SQL + """
, p AS (SELECT row_number() OVER () AS id, TEMP AS x1, PRCP AS x2, floor((TEMP + 10) / 21) AS c
        FROM cur WHERE TEMP IS NOT NULL AND PRCP IS NOT NULL AND PRCP <> 99.99),
cs AS (SELECT c, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(x1 * x1 + x2 * x2) AS mq FROM p GROUP BY c),
d AS (SELECT p.id, p.c, s.c AS oc, s.n AS on_,
             (p.x1 * p.x1 + p.x2 * p.x2) - 2 * (p.x1 * s.m1 + p.x2 * s.m2) + s.mq AS dist
      FROM p CROSS JOIN cs s),
per AS (SELECT id, max(CASE WHEN oc = c THEN on_ END) AS own_n,
               max(CASE WHEN oc = c AND on_ > 1 THEN dist * on_ / (on_ - 1) END) AS a,
               min(CASE WHEN oc <> c THEN dist END) AS b
        FROM d GROUP BY id),
s AS (SELECT CASE WHEN own_n <= 1 THEN 0.0 WHEN greatest(a, b) <= 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
      FROM per)
SELECT CASE WHEN (SELECT count(*) FROM cs) >= 2 THEN (SELECT avg(s) FROM s) END AS silhouette,
       (SELECT count(*) FROM cs) AS clusters, (SELECT count(*) FROM p) AS rows
"""
