"""Toxicity categories from a chain of linear classifiers.

Labels only say whether a text is toxic. The categories before the last are kinds of abuse found in the labelled texts:
groups of toxic texts that share words typical of toxic ones, in any language. The last category is toxic text as such.

The categories are predicted one after another. Each is a logistic regression on the words and word beginnings that tell
toxic from other labelled texts best, and on the probabilities of the categories before it. Beginnings let a model know
inflected and compound forms that no labelled text has. In training, the earlier probabilities come from models fitted on
the other folds, so a later model meets earlier predictions of the quality that it will meet on unseen text.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from brisa.llm.storage import free_name, stored
from brisa.sources.tables import read_table

LABELLED = 20_000  # labelled documents that a chain is fitted on, at most
FOLDS = 3
WORDS = r"\p{L}+"
BEGINNINGS = (3, 4, 5, 7)  # letters
MIN_DOCUMENTS = 5  # labelled documents that a word must occur in to count
VOCABULARY = 2000  # words and beginnings that the models weigh

KINDS = 2  # groups of toxic texts, each a category of its own
KIND_WORDS = 200  # words typical of toxic texts that the groups are told by
CATEGORIES = [*(f"kind{k + 1}" for k in range(KINDS)), "toxic"]


def with_tokens(rows: DataFrame) -> DataFrame:
    """Adds ``tokens``: the distinct words of ``text`` in lower case, and their beginnings, marked by a hyphen.

    A beginning comes once for each word that has it.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORDS), F.lit(0)))
    parts = lambda w: F.array(w, *(F.concat(F.substring(w, 1, n), F.lit("-")) for n in BEGINNINGS))
    return rows.withColumn("tokens", F.flatten(F.transform(words, parts)))


class ToxicityChain:
    """Predicts CATEGORIES in turn; ``fit`` learns from a frame with ``doc_id``, ``text`` and ``toxic`` (0 or 1)."""

    def __init__(self):
        self.words: CountVectorizerModel | None = None
        self.models: list[LogisticRegressionModel | None] = [None] * len(CATEGORIES)

    @staticmethod
    def with_probability(rows: DataFrame, model: LogisticRegressionModel | None, name: str) -> DataFrame:
        if model is None:  # a category that no or every labelled text has
            return rows.withColumn(name, F.lit(0.0))
        rows = model.transform(rows)
        return rows.withColumn(name, vector_to_array("probability")[1]).drop("raw", "probability", "prediction")

    def assembled(self, rows: DataFrame, number: int) -> DataFrame:
        earlier = [f"p{k}" for k in range(number)]
        return VectorAssembler(inputCols=["words", *earlier], outputCol="features").transform(rows.drop("features"))

    def fit_one(self, rows: DataFrame, category: str) -> LogisticRegressionModel | None:
        seen = rows.agg(F.min(category), F.max(category)).first()
        if seen[0] == seen[1]:
            return None
        return LogisticRegression(labelCol=category, regParam=3e-4, maxIter=40, rawPredictionCol="raw", standardization=False).fit(rows)

    @staticmethod
    def telling_words(tokens: DataFrame) -> list[Row]:
        """The words whose share of documents differs most between toxic and other texts, in standard errors.

        ``typical`` says whether toxic texts have the ``word`` more often.
        """
        total, inside = tokens.agg(F.count("*"), F.sum("toxic")).first()
        words = tokens.select("toxic", F.explode("tokens").alias("word"))
        words = words.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).where(F.col("n") >= MIN_DOCUMENTS)
        share, base = F.col("n") / total, inside / total
        more = F.col("hits") - F.col("n") * base
        differs = F.abs(more) / F.sqrt(F.col("n") * base * (1 - base) * (1 - share) + 1)
        return words.orderBy(differs.desc(), "word").limit(VOCABULARY).select("word", (more > 0).alias("typical")).collect()

    @staticmethod
    def with_kinds(rows: DataFrame, typical: list[str]) -> DataFrame:
        """Adds ``kind1``, ``kind2``, ...: whether a text is toxic and in that group by its ``typical`` words."""
        if not typical:
            return rows.withColumns({name: F.lit(0.0) for name in CATEGORIES[:-1]})
        rows = CountVectorizerModel.from_vocabulary(typical, "tokens", "abuse").setBinary(True).transform(rows)
        rows = Normalizer(inputCol="abuse", outputCol="shares").transform(rows)
        toxic = rows.where("toxic = 1").select("doc_id", "shares").orderBy("doc_id").coalesce(1)  # LABELLED short vectors at most
        groups = KMeans(featuresCol="shares", predictionCol="kind", k=KINDS, seed=1).fit(toxic)
        rows = groups.transform(rows)
        return rows.withColumns({name: F.when(F.col("kind") == k, F.col("toxic")).otherwise(0.0) for k, name in enumerate(CATEGORIES[:-1])})

    def fit(self, labelled: DataFrame) -> ToxicityChain:
        seen = labelled.agg(F.min("toxic"), F.max("toxic")).first()
        if seen[0] == seen[1]:
            return self
        tokens = with_tokens(labelled).select("doc_id", "toxic", F.array_distinct("tokens").alias("tokens"))
        tokens = stored(tokens, "labelled-tokens")  # read twice, and more costly to make than to read
        words = self.telling_words(tokens)
        if not words:
            return self
        self.words = CountVectorizerModel.from_vocabulary([w.word for w in words], "tokens", "words").setBinary(True)
        rows = self.with_kinds(self.words.transform(tokens), [w.word for w in words if w.typical][:KIND_WORDS])
        rows = rows.select("words", *CATEGORIES, F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
        for number, category in enumerate(CATEGORIES):
            rows = stored(self.assembled(rows, number).coalesce(labelled.sparkSession.sparkContext.defaultParallelism), "labelled-words")
            self.models[number] = self.fit_one(rows, category)
            if number + 1 < len(CATEGORIES):
                folds = [self.with_probability(rows.where(F.col("fold") == k), self.fit_one(rows.where(F.col("fold") != k), category), f"p{number}")
                         for k in range(FOLDS)]
                rows = folds[0]
                for fold in folds[1:]:
                    rows = rows.unionByName(fold)
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``p0``, ``p1``, ... to a frame with a non-null ``text``: the probabilities of the categories."""
        kept = rows.columns
        if self.words:
            rows = self.words.transform(with_tokens(rows))
        for number, model in enumerate(self.models):
            rows = self.with_probability(rows if model is None else self.assembled(rows, number), model, f"p{number}")
        return rows.select(*kept, *(f"p{k}" for k in range(len(self.models))))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to LABELLED labelled documents, chosen by a hash of their id: ``doc_id``, ``text`` and ``toxic``.

    Labels that are null, or contradict each other for one doc_id, are not used.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    labels = labels.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.join(F.broadcast(chosen), "doc_id")  # LABELLED small rows at most


def toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3, name: str = "toxicity") -> DataFrame:
    """The rows of ``docs`` with a struct column ``name``: each category's probability, and ``rejected``.

    ``rejected`` is true when the last category, ``toxic``, has at least the probability ``threshold``. ``labelled`` is
    what :func:`labelled_texts` gives; without any, nothing is rejected. A null text counts as empty. A column of
    ``docs`` called ``name`` is replaced.
    """
    chain = ToxicityChain().fit(labelled)
    rows = docs.drop(name)
    rows = rows.select(F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = chain.transform(rows)
    chances = [F.col(f"p{k}").alias(category) for k, category in enumerate(CATEGORIES)]
    verdict = F.struct(*chances, (F.col(f"p{len(chances) - 1}") >= threshold).alias("rejected"))
    return rows.select("row", verdict.alias("verdict")).select("row.*", F.col("verdict").alias(name))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not rejected, with their columns unchanged."""
    name = free_name(docs, "toxicity")
    return toxicity(docs, stored(labelled_texts(docs, labels), "labelled-texts"), name=name).where(~F.col(name)["rejected"]).drop(name)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents: a probability per category, and whether the document is rejected."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labelled = stored(labelled_texts(docs, read_table(spark, tables, "labels")), "labelled-texts")
    return toxicity(docs, labelled).select("doc_id", "toxicity.*")
