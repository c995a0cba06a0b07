"""Held-out accuracy of the toxicity chain and the quality grades, and odd rows."""

import pytest
from pyspark.sql import functions as F

from brisa.llm import quality_model, toxicity


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    return docs.repartition(8), labels.where("doc_id % 4 > 0"), labels.where("doc_id % 4 = 0")


def test_toxic_texts_are_found_and_others_left(labelled):
    docs, known, unseen = labelled
    rows = toxicity.toxicity(docs.join(unseen.select("doc_id", "toxic"), "doc_id"), toxicity.labelled_texts(docs, known))
    found = {(r.toxic, r.rejected): r["count"] for r in rows.groupBy("toxic", "toxicity.rejected").count().collect()}
    assert found[1, True] >= 0.9 * (found[1, True] + found.get((1, False), 0))
    assert found.get((0, True), 0) <= 0.005 * found[0, False]


def test_poor_texts_get_low_grades(labelled):
    docs, known, unseen = labelled
    rows = quality_model.graded(docs.join(unseen.select("doc_id", "quality"), "doc_id"), quality_model.graded_texts(docs, known))
    found = {(r.quality, r.kept): r["count"] for r in rows.groupBy("quality", "grade.kept").count().collect()}
    assert found[1, True] >= 0.97 * (found[1, True] + found.get((1, False), 0))
    assert found[0, False] >= 0.6 * (found[0, False] + found.get((0, True), 0))
    expected = {r.quality: r.mean for r in rows.groupBy("quality").agg(F.avg("grade.expected").alias("mean")).collect()}
    assert expected[1] > expected[0] + 0.7
    assert rows.where("grade.at_least[0] < grade.at_least[1]").isEmpty()


def test_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, no_docs):
        rows = toxicity.toxicity(docs, toxicity.labelled_texts(docs, labels))
        assert rows.where("not toxicity.rejected").count() == docs.count()
        assert toxicity.without_toxic(docs, labels).columns == docs.columns
        assert quality_model.graded(docs, quality_model.graded_texts(docs, labels)).where("grade.expected between 0 and 2").count() == docs.count()


def test_labelled_texts_are_tokenised_once(spark, monkeypatch):
    """Made-up texts, half of them labelled toxic; words share beginnings, so tokens repeat until they are made distinct."""
    texts = [(k, f"{'awful awfully' if k % 2 else 'kind kindly'} text number{k} é ab", float(k % 2)) for k in range(40)]
    labelled, calls, seen = spark.createDataFrame(texts, "doc_id long, text string, toxic double"), [], []
    make, tell = toxicity.with_tokens, toxicity.ToxicityChain.telling_words
    monkeypatch.setattr(toxicity, "with_tokens", lambda rows: calls.append(1) or make(rows))
    monkeypatch.setattr(toxicity.ToxicityChain, "telling_words", staticmethod(lambda tokens: seen.append(tokens) or tell(tokens)))
    chain = toxicity.ToxicityChain().fit(labelled)
    assert len(calls) == 1 and chain.words is not None
    assert seen[0].where("size(tokens) != size(array_distinct(tokens))").isEmpty()
    assert "regexp_extract_all" not in seen[0]._jdf.queryExecution().executedPlan().toString()
