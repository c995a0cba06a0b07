"""Text quality as an ordinal grade, from a cumulative-link regression on hashed text.

P(grade >= k) = logistic(w . x + b_k): one set of weights w for all grades, and a threshold b_k for each. Every labelled
text becomes one row per threshold, which asks whether its grade reaches k, and a single logistic regression is fitted on
all rows, with an indicator of the threshold as a feature besides the text. That likelihood orders the thresholds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.storage import stored
from brisa.sources.tables import read_table

LABELLED = 20_000  # graded documents that the model is fitted on, at most
GRADES = 2  # grades are 0 ... GRADES
FEATURES = 1 << 15
TOKENS = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"  # words with their case, numbers, and runs of other signs


def hashed(rows: DataFrame) -> DataFrame:
    """Adds ``hashed``: the shares of hashed tokens in ``text``, as a vector of length 1."""
    rows = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKENS, gaps=False, toLowercase=False).transform(rows)
    rows = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES).transform(rows)
    return Normalizer(inputCol="counts", outputCol="hashed").transform(rows).drop("tokens", "counts")


class OrdinalModel:
    def __init__(self, regularisation: float = 3e-6):
        self.regularisation, self.model = regularisation, None

    def fit(self, graded: DataFrame) -> OrdinalModel:
        """Learn from a frame with ``text`` and ``grade``. Without two different grades no model is made."""
        seen = graded.agg(F.min("grade"), F.max("grade")).first()
        if seen[0] == seen[1]:
            return self
        steps = F.explode(F.array(*(F.lit(k) for k in range(1, GRADES + 1))))
        rows = hashed(graded).withColumn("step", steps).withColumn("reached", (F.col("grade") >= F.col("step")).cast("double"))
        indicators = {f"step{k}": (F.col("step") == k).cast("double") for k in range(2, GRADES + 1)}
        rows = VectorAssembler(inputCols=["hashed", *indicators], outputCol="features").transform(rows.withColumns(indicators))
        rows = stored(rows.select("features", "reached"), "graded-texts")
        fitted = LogisticRegression(labelCol="reached", regParam=self.regularisation, maxIter=60, standardization=False).fit(rows)
        weights = fitted.coefficients.toArray()
        self.thresholds = [fitted.intercept + shift for shift in (0.0, *weights[FEATURES:])]
        self.model = fitted
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``at_least``: the probabilities that the grade is at least 1, 2, ..."""
        if self.model is None:
            return rows.withColumn("at_least", F.array(*(F.lit(1.0) for _ in range(GRADES))))
        none = {f"step{k}": F.lit(0.0) for k in range(2, GRADES + 1)}
        scored = VectorAssembler(inputCols=["hashed", *none], outputCol="features").transform(hashed(rows).withColumns(none))
        scored = self.model.transform(scored).withColumn("odds", vector_to_array("rawPrediction")[1])
        chances = [1 / (1 + F.exp(-(F.col("odds") + (b - self.thresholds[0])))) for b in self.thresholds]
        return scored.withColumn("at_least", F.array(*chances)).select(*rows.columns, "at_least")


def graded_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to LABELLED graded documents, chosen by a hash of their id.

    Grade 0 is poor text, 1 is well-formed but toxic text, 2 is good text. Null labels are not used; of several for one
    doc_id the worst holds.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    labels = labels.agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    chosen = chosen.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), "doc_id")  # LABELLED small rows at most


def graded(docs: DataFrame, labelled: DataFrame, name: str = "grade", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` with a struct column ``name``: ``expected`` grade, ``at_least`` (probabilities) and ``kept``.

    A text is kept when its grade is 1 or more with at least the probability ``least``. A null text counts as empty. A
    column of ``docs`` called ``name`` is replaced. Without labelled texts everything has the highest grade.
    """
    rows = docs.drop(name).select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = OrdinalModel().fit(labelled).transform(rows)
    expected = F.aggregate("at_least", F.lit(0.0), lambda a, b: a + b)
    verdict = F.struct(expected.alias("expected"), "at_least", (F.col("at_least")[0] >= least).alias("kept"))
    return rows.select("row", verdict.alias("verdict")).select("row.*", F.col("verdict").alias(name))


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of all documents, the probability of the highest grade, and whether the document is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rows = graded(docs, stored(graded_texts(docs, read_table(spark, tables, "labels")), "graded-texts"))
    highest = F.col("grade.at_least")[GRADES - 1]
    return rows.select("doc_id", F.col("grade.expected").alias("expected_grade"), highest.alias("highest_probability"), "grade.kept")
