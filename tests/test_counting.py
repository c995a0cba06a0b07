"""Documents per pair, counted where each document's lines are brought together."""

from collections import Counter

import pytest

from brisa.operators import counting

# Made-up lines: repeated rows, a document without id, empty and null texts, and one pair that every document has.
LINES = [(d, f"hot pair w{k % 3} w{k}") for d in (1, 2, 3, 4, None) for k in range(6)] * 2
LINES += [(1, "long pair, long pair")] * 40 + [(None, "no id")] * 30 + [(5, ""), (5, None), (6, "one"), (7, "hot pair")]


@pytest.mark.parametrize("longest", [100_000, 35, 15, 0])
def test_documents_per_pair_with_long_documents(spark, monkeypatch, longest):
    monkeypatch.setattr(counting, "LONG_DOCUMENT", longest)
    total, docs = Counter(), {}
    for doc, text in LINES:
        words = [word.replace(",", " ") for word in (text or "").upper().split()]
        for pair in map("".join, zip(words, words[1:])):
            total[pair] += 1
            docs.setdefault(pair, set()).add(doc)
    lines = spark.createDataFrame(LINES, "doc_id long, value string").repartition(3)
    found = counting.pair_document_frequency(lines)
    assert found.columns == ["pair", "docs", "n"]
    assert sorted(map(tuple, found.collect())) == sorted((p, len(docs[p]), n) for p, n in total.items())
