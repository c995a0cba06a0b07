"""Removal of repeated lines against a plain version."""

import random

import pytest

from brisa.llm import line_dedup
from tests.llm.conftest import SCHEMA, fold


def expected(rows, shortest=10):
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), float("inf")), rank(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < shortest or first[key(x)] >= rank(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def lined(spark):
    """Invented documents of drawn lines: one line in most of them, others in a few, odd white space and letters."""
    rng = random.Random(8)
    common = ["Read our terms of use", "  ÄRZTE und Pfleger hier\t", "all rights reserved.", "short one", "123456789", "1234567890", "é" * 9, "é" * 10]
    draw = lambda: rng.choice(common + ["", " "]) if rng.random() < 0.6 else f"line {rng.randint(0, 60)} of some text"
    texts = ["\n".join(draw() for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += ["\n".join(draw() if k % 97 == 0 else f"own line number {k}" for k in range(3000)), "\n\n", "\n", "", None, "READ OUR TERMS OF USE\r"]
    texts += ["\x0bread our terms of use\x0c", " read our terms of use", "ärzte und pfleger hier", "\n".join([common[0]] * 200)]
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, "en", "s", 1, "a", "b", "c") for i, t in zip(ids, texts)]
    rows += [rows[3], (None, texts[3], None, None, None, None, None, None), (None, texts[5], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("frequent", [10, 1000])
def test_repeated_lines_go(lined, odd_docs, frequent):
    for docs in (lined, odd_docs):
        found = line_dedup.without_repeated_lines(docs, frequent=frequent)
        assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
        want = expected([(r.doc_id, r.text) for r in docs.collect()])
        assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()), key=str) == want


def test_no_documents(no_docs):
    assert line_dedup.without_repeated_lines(no_docs).count() == 0
