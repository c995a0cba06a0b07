"""Removal of repeated passages against checking every window."""

import os
import subprocess
import sys

import pyarrow as pa
import pytest

from brisa.llm import passages
from tests.llm.conftest import words


def expected(rows, window):
    earliest = {}
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    for doc_id, text in rows:
        w = words(text)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            earliest[key] = min(earliest.get(key, float("inf")), rank(doc_id))
    out = []
    for doc_id, text in rows:
        w, gone = words(text), set()
        for i in range(len(w) - window + 1):
            if earliest[tuple(w[i : i + window])] < rank(doc_id):
                gone.update(range(i, i + window))
        out.append((doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [13, 6])
def test_every_repeated_window_goes(odd_docs, window):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    found = passages.without_repeats(odd_docs, window)
    assert found.columns == [*odd_docs.columns, "n_words", "n_removed"]
    found = found.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in found), key=str) == expected(rows, window)
    unchanged = {(r.doc_id, r.text) for r in found if not r.n_removed}
    assert unchanged <= set(rows)


def test_long_periodic_runs_that_differ_in_the_middle(spark):
    """Invented tables of one repeated value: runs with equal ends and lengths, but another value between them."""
    rows = []
    for k in range(40):
        texts = [[f"v{k}"] * 20 + [middle] + [f"v{k}"] * 20 for middle in ("7", "8")]
        rows += [(3 * k + i, " ".join(text)) for i, text in enumerate([*texts, texts[1][9:32]])]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in found), key=str) == expected(rows, 13)


def test_texts_are_cut_in_a_new_process():
    """Spark replaces workers that were idle for long, so the last step can't count on what earlier steps imported."""
    spans = pa.array([[{"start": 1, "windows": 1}], None], pa.list_(pa.struct({"start": pa.int64(), "windows": pa.int64()})))
    batch = pa.RecordBatch.from_arrays([pa.array(["a b c d", "e f"]), spans], ["text", "spans"])
    rows = pa.BufferOutputStream()
    with pa.ipc.new_stream(rows, batch.schema) as stream:
        stream.write_batch(batch)
    code = """
import sys
import pyarrow as pa
from brisa.llm.passages import cut
kept, words, removed = cut(pa.ipc.open_stream(sys.stdin.buffer).read_next_batch(), 0, 1, 2)
print(kept.to_pylist(), words.tolist(), removed.tolist())
"""
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    ran = subprocess.run([sys.executable, "-c", code], input=rows.getvalue().to_pybytes(), env=env, capture_output=True)
    assert ran.stdout.decode().strip() == "['a d', 'e f'] [4, 2] [2, 0]", ran.stderr.decode()


def test_no_documents(no_docs):
    assert passages.without_repeats(no_docs).count() == 0
