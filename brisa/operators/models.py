"""Rain classifiers and weather clusters on ``pyspark.ml``: logistic regression, a random forest and k-means.

Training rows are assembled once and persisted across the iterations of a fit. Labels are indexed on training rows
only, so scoring a test set never re-fits the label mapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Model presets of the rain classifiers and the weather clusters.
LOGISTIC_FEATURES = ["STNCDE", "DEW", "TEMP", "PRCPN", "SLVP", "STAP", "VISB", "Th", "WINDSPD", "MXSPD", "MINIMUM", "MAXIMUM"]
FOREST_FEATURES = ["YEARMODA", "DEW", "TEMP", "PRCPN", "SLVP", "STAP", "VISB"]
KMEANS_FEATURES = FOREST_FEATURES
FOREST_TREES = 10
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 207336481
MAX_CATEGORIES = 20
KMEANS_K = 6
KMEANS_SEED = 4
KMEANS_ITERATIONS = 20
KMEANS_TOLERANCE = 1e-4


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column, in order; a null or non-numeric value fails the job."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_label_index(df: DataFrame, col: str = "R", order: str = "frequencyDesc"):
    """Fitted label indexer: most frequent value gets index 0, ties alphabetical (``alphabetAsc`` for value order)."""
    return StringIndexer(inputCol=col, outputCol="label", stringOrderType=order).fit(df)


def fit_feature_index(df: DataFrame, col: str = "features", max_categories: int = MAX_CATEGORIES):
    """Fitted vector indexer: slots with at most ``max_categories`` distinct values become categorical."""
    return VectorIndexer(inputCol=col, outputCol=f"indexed_{col}", maxCategories=max_categories).fit(df)


def decode_labels(df: DataFrame, labels: Sequence[str], col: str = "prediction", out: str = "predicted_label") -> DataFrame:
    """Map label indexes back to their values, as text."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels)).transform(df)


def label_indexer(label: str = "R", order: str = "frequencyDesc") -> StringIndexer:
    """Index label values by descending frequency (ties alphabetical), into column ``label``."""
    return StringIndexer(inputCol=label, outputCol="label", stringOrderType=order, handleInvalid="error")


def positive_score(col: str = "probability", index: int = 1) -> F.Column:
    """Element ``index`` of a probability or raw-prediction vector."""
    return vector_to_array(col)[index]


def logistic_regression(penalty: float = 0.0) -> LogisticRegression:
    """Binary logistic regression with intercept on standardised features, unregularised unless given a ``penalty``."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=penalty, elasticNetParam=0.0,
                              tol=1e-6, fitIntercept=True, standardization=True, threshold=0.5)


def fit_logistic(train: DataFrame, features: Sequence[str] = LOGISTIC_FEATURES, label: str = "R") -> PipelineModel:
    """The rain regression: label index, assembler and an unregularised :func:`logistic_regression`."""
    stages = [label_indexer(label), VectorAssembler(inputCols=list(features), outputCol="features"), logistic_regression()]
    return Pipeline(stages=stages).fit(train)


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FOREST_FEATURES,
    label: str = "R",
    trees: int = FOREST_TREES,
    seed: int = FOREST_SEED,
) -> PipelineModel:
    """A classification forest: label index, assembler, categorical slot detection, forest and label decoder."""
    indexer = label_indexer(label).fit(train)
    stages = [
        indexer,
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=MAX_CATEGORIES),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=FOREST_DEPTH,
                               maxBins=FOREST_BINS, impurity="gini", featureSubsetStrategy="auto",
                               bootstrap=True, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_r", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_kmeans(
    train: DataFrame, features: Sequence[str] = KMEANS_FEATURES, k: int = KMEANS_K, seed: int = KMEANS_SEED
) -> tuple[VectorAssembler, KMeansModel]:
    """k-means with the parallel k-means++ start on unscaled features."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=KMEANS_ITERATIONS,
                tol=KMEANS_TOLERANCE, initMode="k-means||", distanceMeasure="euclidean")
    return assembler, km.fit(assembler.transform(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds ``label``, ``prediction`` and ``probability`` (of index 1)."""
    out = model.transform(df)
    return out.withColumn("probability", positive_score("probability"))


def centres(model: KMeansModel) -> list[list[float]]:
    """The fitted centres in cluster order, as plain lists (k rows)."""
    return [[float(v) for v in c] for c in model.clusterCenters()]


def forest_node_table(spark, forest_model, path: str) -> DataFrame:
    """The nodes of a fitted forest as a DataFrame, from the model's own Parquet persistence saved at ``path``.

    The saved node ids are pre-order positions within each tree (root 0). Parents come from one join with the
    child links; depths from one small join per tree level, bounded by the model's maximum depth.
    """
    forest_model.write().save(path)
    saved = spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*")
    links = saved.select(
        "tree", F.col("id").alias("parent"), F.explode(F.array("leftChild", "rightChild")).alias("node")
    ).where(F.col("node") >= 0)
    nodes = saved.withColumnRenamed("id", "node").join(links, ["tree", "node"], "left")
    level = nodes.where(F.col("parent").isNull()).select("tree", "node", F.lit(0).alias("depth"))
    depths = level
    for d in range(1, forest_model.getMaxDepth() + 1):
        level = links.join(level.select("tree", F.col("node").alias("parent")), ["tree", "parent"]).select(
            "tree", "node", F.lit(d).alias("depth")
        )
        depths = depths.unionByName(level)
    leaf = F.col("leftChild") < 0
    continuous = F.col("split.numCategories") < 0
    values = F.col("split.leftCategoriesOrThreshold")
    return nodes.join(depths, ["tree", "node"]).select(
        F.col("tree").cast("int"),
        F.col("node").cast("int"),
        F.col("parent").cast("int"),
        F.col("depth").cast("int"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf & continuous, values[0]).alias("threshold"),
        F.when(~leaf & ~continuous, F.array_sort(values)).alias("categories"),
        "prediction",
        "impurity",
    )
