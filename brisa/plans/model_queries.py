"""Rain classifiers and weather clusters trained on the cleaned table, with their reports and diagnostics.

Training rows are the cleaned 2009-2017 rows and test rows the cleaned 2018 rows (each file imputed with its own
means), without nulls in the model's features; the rain classifiers also leave out rows without R. Naive Bayes reads the raw files, one model per yearly file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators import bayes, curves, metrics, models
from brisa.operators.cleaning import clean_weather
from brisa.operators.splits import seeded_draw
from brisa.session import fresh_dir
from brisa.sources.sinks import read_csv_output, write_csv, write_curve, write_table
from brisa.sources.tables import read_weather

# Raw features of the per-year naive Bayes, and its seeded 70/30 draw.
BAYES_FEATURES = ["YEARMODA", "PRCP", "SLP", "STP", "VISIB"]
BAYES_SEED = 1234
TRAIN_SHARE = 0.7
# Cleaned features of the naive Bayes in the model comparison.
BAYES_CLEAN_FEATURES = ["YEARMODA", "PRCPN", "SLVP", "STAP", "VISB"]


def cleaned_rows(spark: SparkSession, base_dir: str, features: list[str], labelled: bool = True) -> DataFrame:
    """Cleaned rows of 2009-2018 with ``split``, without nulls in ``features`` and, if ``labelled``, in R."""
    weather = read_weather(spark, base_dir).where(F.col("src_year").between(2009, 2018))
    cleaned = clean_weather(weather)
    return models.complete_rows(cleaned, [*features, "R"] if labelled else features)


def train_test(
    spark: SparkSession, base_dir: str, features: list[str], keep: tuple[str, ...] = (), labelled: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The persisted training and test rows for a model on ``features``."""
    cols = list(dict.fromkeys(["STNCDE", "YEARMODA", "R", *features, *keep, "split"]))
    rows = cleaned_rows(spark, base_dir, features, labelled).select(*cols).persist()
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


# --- label and feature indexing ------------------------------------------------------------------------------------


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rain-flag value of the training rows, by descending frequency (ties by text), with its index."""
    train = cleaned_rows(spark, base_dir, []).where(F.col("split") == "train")
    idx = bayes.label_index(train, "R", out="index")
    return idx.select(F.col("r_value").alias("value"), "rows", "index")


def feature_index(spark: SparkSession, base_dir: str, max_categories: int = models.MAX_CATEGORIES) -> DataFrame:
    """For each logistic feature slot: distinct training values, whether it is categorical, and its categories.

    The slots are unpivoted and de-duplicated per (slot, value) in one grouping; the category lists are gathered
    only for slots with at most ``max_categories`` values, so no unbounded list is ever built.
    """
    feats = models.LOGISTIC_FEATURES
    train = cleaned_rows(spark, base_dir, feats, labelled=False).where(F.col("split") == "train")
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(feats)])
    values = train.select(F.inline(slots)).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("_n"))
    values = values.persist()
    counts = values.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    small = values.join(counts.where(F.col("distinct_values") <= max_categories), "slot", "left_semi")
    cats = small.groupBy("slot").agg(F.array_sort(F.collect_list("value")).alias("_sorted"))
    zero_first = F.concat(F.filter("_sorted", lambda v: v == 0.0), F.filter("_sorted", lambda v: v != 0.0))
    names = F.array(*[F.lit(c) for c in feats])
    out = counts.join(cats.select("slot", zero_first.alias("categories")), "slot", "left")
    return out.select(
        F.col("slot").cast("int"),
        F.element_at(names, F.col("slot") + 1).alias("feature"),
        "distinct_values",
        (F.col("distinct_values") <= max_categories).alias("categorical"),
        "categories",
    )


# --- logistic regression -------------------------------------------------------------------------------------------


def _logistic_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = train_test(spark, base_dir, models.LOGISTIC_FEATURES)
    model = models.fit_logistic(train)
    return models.score(model, test)


def logistic_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 2018 test row scored by the logistic regression fitted on 2009-2017."""
    scored = _logistic_scored(spark, base_dir)
    return scored.select("STNCDE", "YEARMODA", "R", "label", "probability", "prediction")


def _job_report(spark: SparkSession, scored: DataFrame, out_dir: str) -> DataFrame:
    """Write the ROC curve and the one-row report of a scored test set; return the report."""
    scored = scored.select("label", "prediction", F.col("probability").alias("score")).persist()
    cum = curves.cumulative_scores(scored)
    write_curve(curves.roc_points(cum), f"{out_dir}/roc")
    report = metrics.binary_report(scored, cum=cum)
    write_csv(report, f"{out_dir}/report", single_file=True)
    schema = "total bigint, correct bigint, wrong bigint, tp bigint, tn bigint, fn bigint, fp bigint, pred_pos bigint, " \
             "pred_neg bigint, accuracy double, error double, roc_auc double, pr_auc double"
    return read_csv_output(spark, f"{out_dir}/report", schema)


def logistic_rain_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the rain logistic regression, score 2018, write the ROC curve and the report, and return the report."""
    out_dir = out_dir or fresh_dir(spark, "logistic_rain")
    return _job_report(spark, _logistic_scored(spark, base_dir), out_dir)


# --- random forest -------------------------------------------------------------------------------------------------


def _forest(spark: SparkSession, base_dir: str):
    train, test = train_test(spark, base_dir, models.FOREST_FEATURES)
    model = models.fit_forest(train)
    return model, models.score(model, test)


def forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 2018 test row scored by the 10-tree forest, with the predicted index decoded back to the R value."""
    _, scored = _forest(spark, base_dir)
    return scored.select("STNCDE", "YEARMODA", "R", "label", "probability", "prediction", "predicted_r")


def _nodes_frame(spark: SparkSession, model) -> DataFrame:
    return models.forest_node_table(spark, model.stages[3], fresh_dir(spark, "forest_model"))


def forest_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted forest's structure, one row per node in pre-order within each tree."""
    model, _ = _forest(spark, base_dir)
    return _nodes_frame(spark, model)


def forest_rain_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest, score 2018, write the ROC curve, the report, the node table and the tree text; return the
    report."""
    out_dir = out_dir or fresh_dir(spark, "forest_rain")
    model, scored = _forest(spark, base_dir)
    write_table(_nodes_frame(spark, model), f"{out_dir}/nodes")
    _write_tree_text(spark, model, f"{out_dir}/trees")
    return _job_report(spark, scored, out_dir)


def _write_tree_text(spark: SparkSession, model, path: str) -> None:
    text = model.stages[3].toDebugString
    lines = [(i, line) for i, line in enumerate(text.splitlines())]
    frame = spark.createDataFrame(lines, "line_no int, value string")
    frame.repartition(1).sortWithinPartitions("line_no").select("value").write.text(path)


def forest_tree_text_dump(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitted forest as nested if-else text and return its lines (``line_no, text``)."""
    out_dir = out_dir or fresh_dir(spark, "forest_text")
    model, _ = _forest(spark, base_dir)
    _write_tree_text(spark, model, out_dir)
    text = model.stages[3].toDebugString
    return spark.createDataFrame(list(enumerate(text.splitlines())), "line_no int, text string")


# --- naive Bayes per yearly file -----------------------------------------------------------------------------------


def _bayes_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year's rows without nulls in the features and R, labelled by the year's frequency index, with ``train``."""
    cols = ["src_year", "STNCDE", "ingested_at", "R", *BAYES_FEATURES]
    rows = models.complete_rows(read_weather(spark, base_dir).select(*cols), [*BAYES_FEATURES, "R"])
    rows = rows.withColumn("_draw", seeded_draw(BAYES_SEED, cols)).withColumn("train", F.col("_draw") < TRAIN_SHARE)
    index = bayes.label_index(rows, "R", by=["src_year"])
    return bayes.attach_label(rows, index, "R", by=["src_year"])


def _bayes_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _bayes_rows(spark, base_dir)
    model = bayes.fit(rows.where("train"), BAYES_FEATURES, "label", by=["src_year"])
    return bayes.predict(rows, model, BAYES_FEATURES, by=["src_year"])


def bayes_yearly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yearly file: a seeded 70/30 split, a naive Bayes fit on its training rows, and both accuracies."""
    scored = _bayes_scored(spark, base_dir)
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return scored.groupBy("src_year").agg(
        F.count_if(F.col("train")).alias("train_rows"),
        F.count_if(~F.col("train")).alias("test_rows"),
        F.avg(F.when(F.col("train"), hit)).alias("train_accuracy"),
        F.avg(F.when(~F.col("train"), hit)).alias("test_accuracy"),
    )


def bayes_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per yearly file, summary statistics of the label and the naive Bayes prediction over its test rows."""
    scored = _bayes_scored(spark, base_dir).where(~F.col("train"))
    out = metrics.summarize(scored, ["label", "prediction"], by=["src_year"])
    return out


def bayes_model_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes parameters per yearly file, fitted on all of the year's rows: one row per class and feature."""
    cols = ["src_year", "R", *BAYES_FEATURES]
    rows = models.complete_rows(read_weather(spark, base_dir).select(*cols), [*BAYES_FEATURES, "R"])
    index = bayes.label_index(rows, "R", by=["src_year"])
    labelled = bayes.attach_label(rows, index, "R", by=["src_year"])
    model = bayes.fit(labelled, BAYES_FEATURES, "label", by=["src_year"])
    names = F.array(*[F.lit(c) for c in BAYES_FEATURES])
    per_feature = model.select(
        "src_year", "label", "log_prior", F.posexplode(F.arrays_zip(names.alias("feature"), F.col("theta").alias("log_theta")))
    )
    with_value = per_feature.join(index.select("src_year", "r_value", "label"), ["src_year", "label"])
    return with_value.select(
        "src_year", "label", "r_value", F.col("col.feature").alias("feature"), "log_prior", F.col("col.log_theta").alias("log_theta")
    )


BAYES_MODEL_PARAMETERS_SQL = """
WITH r AS (SELECT src_year, CAST(R AS VARCHAR) AS r_value, YEARMODA, PRCP, SLP, STP, VISIB FROM weather_raw
           WHERE YEARMODA IS NOT NULL AND PRCP IS NOT NULL AND SLP IS NOT NULL AND STP IS NOT NULL AND VISIB IS NOT NULL
             AND R IS NOT NULL),
c AS (SELECT src_year, r_value, count(*) AS n_k, sum(YEARMODA)::DOUBLE AS s0, sum(PRCP) AS s1, sum(SLP) AS s2,
             sum(STP) AS s3, sum(VISIB) AS s4 FROM r GROUP BY src_year, r_value),
l AS (SELECT *, CAST(row_number() OVER (PARTITION BY src_year ORDER BY n_k DESC, r_value) - 1 AS DOUBLE) AS label,
             sum(n_k) OVER (PARTITION BY src_year) AS n, count(*) OVER (PARTITION BY src_year) AS k FROM c),
f AS (SELECT src_year, label, r_value, ln((n_k + 1) / (n + k)) AS log_prior, s0 + s1 + s2 + s3 + s4 AS tot,
             [s0, s1, s2, s3, s4] AS s FROM l)
SELECT src_year, label, r_value, ['YEARMODA', 'PRCP', 'SLP', 'STP', 'VISIB'][i] AS feature, log_prior,
       ln((s[i] + 1) / (tot + 5)) AS log_theta
FROM f, range(1, 6) t(i)
"""


# --- comparisons ---------------------------------------------------------------------------------------------------


def _areas(scored: DataFrame) -> tuple[float | None, float | None]:
    return curves.areas(curves.cumulative_scores(scored.select(F.col("probability").alias("score"), "label")))


def rain_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression, forest and naive Bayes fitted on the same 2009-2017 rows and compared on 2018."""
    feats = list(dict.fromkeys(models.LOGISTIC_FEATURES + models.FOREST_FEATURES + BAYES_CLEAN_FEATURES))
    train, test = train_test(spark, base_dir, feats)
    results = []
    for name, fit, cols in (
        ("logistic", models.fit_logistic, models.LOGISTIC_FEATURES),
        ("forest", models.fit_forest, models.FOREST_FEATURES),
    ):
        scored = models.score(fit(train, cols), test).persist()
        acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
        roc, pr = _areas(scored)
        results.append((name, acc["n"], acc["a"], roc, pr))
    nonneg = F.lit(True)
    for c in BAYES_CLEAN_FEATURES:
        nonneg = nonneg & (F.col(c) >= 0)
    index = bayes.label_index(train, "R")
    b_train = bayes.attach_label(train.where(nonneg), index, "R")
    b_test = bayes.attach_label(test.where(nonneg), index, "R")
    model = bayes.fit(b_train, BAYES_CLEAN_FEATURES, "label")
    scored = bayes.predict(b_test, model, BAYES_CLEAN_FEATURES).persist()
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
    roc, pr = _areas(scored)
    results.append(("bayes", acc["n"], acc["a"], roc, pr))
    return spark.createDataFrame(results, "model string, test_rows bigint, accuracy double, roc_auc double, pr_auc double")


def yearly_rain_model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each year 2010-2018: the logistic model fitted on the previous file, scored on this one.

    Every file is imputed with its own means; the nine fits run one after another on the persisted cleaned rows.
    """
    feats = models.LOGISTIC_FEATURES
    weather = read_weather(spark, base_dir).where(F.col("src_year").between(2009, 2018))
    cleaned = clean_weather(weather, keep=["src_year"])
    rows = models.complete_rows(cleaned, [*feats, "R"]).select("src_year", "R", *feats).persist()
    # Rows and rain-flag classes of every file, from one grouped aggregate.
    sizes = {
        r["src_year"]: (r["n"], r["classes"])
        for r in rows.groupBy("src_year").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("R").alias("classes")).collect()
    }
    results = []
    for year in range(2010, 2019):
        train = rows.where(F.col("src_year") == year - 1)
        test = rows.where(F.col("src_year") == year)
        (n_train, classes), (n_test, _) = sizes.get(year - 1, (0, 0)), sizes.get(year, (0, 0))
        acc = roc = None
        if n_train and n_test and classes > 1:
            scored = models.score(models.fit_logistic(train), test).persist()
            acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
            roc, _ = _areas(scored)
        results.append((year, n_train, n_test, acc, roc))
    return spark.createDataFrame(results, "test_year int, train_rows bigint, test_rows bigint, accuracy double, roc_auc double")


# --- k-means -------------------------------------------------------------------------------------------------------


def _kmeans(spark: SparkSession, base_dir: str, k: int = models.KMEANS_K):
    train, test = train_test(spark, base_dir, models.KMEANS_FEATURES, labelled=False)
    assembler, model = models.fit_kmeans(train, k=k)
    return assembler, model, train, test


def kmeans_weather_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six clusters of the cleaned training rows: centres, training rows per cluster and the test silhouette."""
    assembler, model, train, test = _kmeans(spark, base_dir)
    assigned = model.transform(assembler.transform(train))
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    test_assigned = model.transform(assembler.transform(test))
    sil = metrics.silhouette(test_assigned, models.KMEANS_FEATURES, "cluster").first()["silhouette"]
    rows = [(i, c, sizes.get(i, 0), sil) for i, c in enumerate(models.centres(model))]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, train_rows bigint, silhouette double")


def kmeans_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 2018 test row with its nearest of the six weather clusters."""
    assembler, model, _, test = _kmeans(spark, base_dir)
    return model.transform(assembler.transform(test)).select("STNCDE", "YEARMODA", F.col("cluster").cast("int"))


def kmeans_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cluster's training members: count, first and last day, mean TEMP, PRCPN and VISB, and rain share."""
    assembler, model, train, _ = _kmeans(spark, base_dir)
    assigned = model.transform(assembler.transform(train))
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("YEARMODA").alias("first_day"),
        F.max("YEARMODA").alias("last_day"),
        F.avg("TEMP").alias("mean_temp"),
        F.avg("PRCPN").alias("mean_prcpn"),
        F.avg("VISB").alias("mean_visb"),
        F.avg(F.coalesce(F.col("R") == 1, F.lit(False)).cast("double")).alias("rain_share"),
    )


def kmeans_cost_by_k(spark: SparkSession, base_dir: str, ks: range = range(2, 11)) -> DataFrame:
    """Within-cluster sum of squared distances of the training rows for each k, to choose k."""
    train, _ = train_test(spark, base_dir, models.KMEANS_FEATURES, labelled=False)
    n = train.count()
    rows = []
    for k in ks:
        _, model = models.fit_kmeans(train, k=k)
        rows.append((k, n, float(model.summary.trainingCost)))
    return spark.createDataFrame(rows, "k int, rows bigint, cost double")


def _index_sql() -> tuple[str, str]:
    from brisa.plans.weather_jobs import WEATHER_CLEAN_JOB_SQL

    base = "WITH cw AS (" + WEATHER_CLEAN_JOB_SQL + ") "
    label = base + (
        "SELECT CAST(R AS VARCHAR) AS value, count(*) AS rows, "
        "CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(R AS VARCHAR)) - 1 AS DOUBLE) AS index "
        "FROM cw WHERE split = 'train' AND R IS NOT NULL GROUP BY R"
    )
    feats = models.LOGISTIC_FEATURES
    complete = " AND ".join(f'"{c}" IS NOT NULL' for c in feats)
    unions = " UNION ALL ".join(
        f"SELECT {i} AS slot, '{c}' AS feature, CAST(\"{c}\" AS DOUBLE) AS v FROM t" for i, c in enumerate(feats)
    )
    feature = base + (
        f"SELECT slot, feature, count(DISTINCT v) AS distinct_values, count(DISTINCT v) <= 20 AS categorical, "
        "CASE WHEN count(DISTINCT v) <= 20 THEN list_concat(list_filter(list_sort(list(DISTINCT v)), lambda x: x = 0), "
        "list_filter(list_sort(list(DISTINCT v)), lambda x: x <> 0)) END AS categories "
        f"FROM (WITH t AS (SELECT * FROM cw WHERE split = 'train' AND {complete}) {unions}) GROUP BY slot, feature"
    )
    return label, feature


LABEL_INDEX_SQL, FEATURE_INDEX_SQL = _index_sql()
