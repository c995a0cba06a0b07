"""Exact counts behind the language model, and its scores on unseen text."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from brisa.llm import language_model
from tests.llm.conftest import fold, words


def test_base_score_is_exact(odd_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    found = language_model.language_scores(odd_docs, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)), log2_bits=24).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    tokens = lambda text: [*words(fold(text)), None]
    counts = Counter(t for r in odd_docs.collect() if r.doc_id is None or r.doc_id % 3 != 1 for t in tokens(r.text))
    total = sum(counts.values())
    assert len(found) == odd_docs.count()
    for r in found:
        assert r.train_tokens == total and r.score <= 0
        if r.doc_id is not None:
            own = tokens(texts[r.doc_id])
            assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)


def test_word_order_counts(spark):
    order = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(order[i % 5 :])) for i in range(40)] + [(100, " ".join(order)), (101, " ".join(order[::-1]))]
    scores = {r.doc_id: r.score for r in language_model.language_scores(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100, log2_bits=20).collect()}
    assert scores[100] > scores[101] + 20


def test_more_items_than_a_filter_holds(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(60)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(texts[:60], 100)], "doc_id long, text string")
    small, large = ({r.doc_id: r.score for r in language_model.language_scores(
        docs, F.col("doc_id").between(60, 99), log2_bits=bits).where("held_out").collect()} for bits in (14, 24))
    assert len(large) == 40 and all(abs(small[i] - large[i]) < 0.1 * abs(large[i]) for i in large)


def test_pairs_seen_once_count(spark):
    order = [f"w{i}" for i in range(50)]
    rows = [(0, " ".join(order)), (100, " ".join(order)), (101, " ".join(order[::-1]))]
    scores = {r.doc_id: r.score for r in language_model.language_scores(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100, log2_bits=20).collect()}
    assert scores[100] > scores[101] + 20


def test_unseen_pairs_get_what_seen_ones_leave(spark):
    """All counts are 1, which the filter keeps exactly: 51 tokens, all different."""
    order = [f"w{i}" for i in range(50)]
    rows = [(0, " ".join(order)), (100, " ".join(order[::-1])), (101, "new w7")]
    scores = {r.doc_id: r.score for r in language_model.language_scores(
        spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100, log2_bits=20).collect()}
    alone, unknown = 2 / 103, 1 / 103
    assert math.isclose(scores[100], 51 * math.log10(0.4 * alone), rel_tol=1e-9)
    assert math.isclose(scores[101], math.log10(0.4 * unknown) + math.log10(alone) + math.log10(0.4 * alone), rel_tol=1e-9)


def test_no_documents(no_docs):
    assert language_model.language_scores(no_docs, F.lit(False), log2_bits=20).count() == 0
