"""Text statistics against plain counting, and robust outliers."""

import numpy as np

from brisa.llm import quality_rules
from tests.llm.conftest import words


def plain(text):
    text = text or ""
    w = words(text)
    seen, twice = {}, set()
    for i in range(len(w) - 7):
        seen.setdefault(tuple(w[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            twice.update(i + k for i in places for k in range(8))
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)


def test_statistics(odd_docs, no_docs, spark):
    extra = spark.createDataFrame([(900, "a\na\n \n \nb # *$\na" * 9), (901, "1 2 3 4 5 6 7 8 " * 2 + "9 " + "1 2 3 4 5 6 7 8 9")], "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.judged(docs).select("doc_id", "quality.*").collect()
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in found), key=str) == sorted(((r.doc_id, *plain(r.text)) for r in docs.collect()), key=str)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept is False or not r.base_failed
    assert quality_rules.judged(no_docs).count() == 0


def test_outliers_do_not_hide_each_other(spark):
    """A fifth of one group is made-up noise; the rest of it and the other group stay."""
    fine = "concat_ws(' ', transform(sequence(1, 60), i -> substr(sha2(cast(id * 100 + i as string), 256), 1, 3 + cast((id + i) % 4 as int))))"
    noise = "concat_ws(' ', transform(sequence(1, 60), i -> concat(substr(sha2(cast(id * 100 + i as string), 256), 1, 4), '%%%$$$')))"
    docs = spark.range(1000).selectExpr("id as doc_id", f"if(id % 10 = 0, {noise}, {fine}) as text", "'en' as lang", "if(id % 2 = 0, 'a', 'b') as source")
    kept = {r.doc_id for r in quality_rules.judged(docs).where("quality.kept").collect()}
    assert kept == {k for k in range(1000) if k % 10}


def plain_distances(x, floors):
    """Robust Mahalanobis distances of the rows of one group."""
    middle = lambda values, share: np.quantile(values, share, axis=0, method="inverted_cdf")
    least = np.diag(np.square(floors))
    centre, covariance = middle(x, 0.5), np.diag(((middle(x, 0.75) - middle(x, 0.25)) / 1.35) ** 2) + least
    far = lambda: np.einsum("ij,ij->i", (x - centre) @ np.linalg.inv(covariance), x - centre)
    for _ in range(quality_rules.STEPS):
        near = x[far() <= middle(far(), quality_rules.NEAREST) + 1e-9]
        centre, covariance = near.mean(axis=0), np.cov(near.T, bias=True) + least
    return np.sqrt(far())


def test_repeated_words_alone_can_reject_a_text(spark):
    """Made-up texts of 55 words. Every fiftieth says eight words twice: 29%, which the fixed limit lets pass."""
    word = "substr(sha2(cast(id * 100 + i as string), 256), 1, 3 + cast((id * 7 + i * i) % 5 as int))"
    places = "transform(sequence(1, 55), i -> if(id % 50 = 0 and i > 40 and i <= 48, i - 30, i))"
    docs = spark.range(600).selectExpr("id as doc_id", f"concat_ws(' ', transform({places}, i -> {word})) as text", "'en' as lang", "'a' as source")
    found = quality_rules.judged(docs).select("doc_id", "quality.*").orderBy("doc_id").toPandas()
    assert not found.base_failed.any()
    assert set(found.doc_id[~found.kept]) == set(range(0, 600, 50))
    x = np.column_stack([np.log(found.word_chars / found.n_words), np.zeros(600), np.zeros(600), np.sqrt(found.n_repeat_words / found.n_words)])
    assert np.allclose(found.distance, plain_distances(x, list(quality_rules.STATISTICS.values())), atol=0.05)
