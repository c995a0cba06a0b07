"""The shingle join against comparing all pairs."""

import numpy as np
import pytest

from brisa.llm import ngram_join
from tests.llm.conftest import fold, words


def shingles(text, size):
    w = words(fold(text))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def classes(rows, size, threshold):
    """All pairs, then the smallest id reachable, for (id, text) rows."""
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for k, (doc_id, _) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if label[m] == label[k] and rows[m][0] is not None]
        out.append((doc_id, len(sets[k]), min(ids) if ids and sets[k] else doc_id))
    return sorted(out, key=str)


@pytest.mark.parametrize("size,threshold", [(3, 0.9), (5, 0.8), (2, 0.6)])
def test_classes_equal_all_pairs(odd_docs, size, threshold):
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    found = ngram_join.shingle_classes(odd_docs, size, threshold)
    assert sorted(map(tuple, found.collect()), key=str) == classes(rows, size, threshold)


def test_large_groups_are_searched_in_blocks(odd_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    found = ngram_join.shingle_classes(odd_docs, 3, 0.8)
    assert sorted(map(tuple, found.collect()), key=str) == classes(rows, 3, 0.8)


def test_one_row_of_each_class_stays(odd_docs):
    kept = ngram_join.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = list({(r.doc_id, r.text) for r in odd_docs.collect()})
    expected = {(d, t) for (d, t) in rows if dict((x[0], x[2]) for x in classes(rows, 5, 0.8))[d] == d and d is not None}
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id is not None) == sorted(expected, key=lambda x: x[0])


def test_no_documents(no_docs):
    assert ngram_join.shingle_classes(no_docs).count() == 0
    assert ngram_join.drop_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.9, 0.95])
def test_linked_sets_have_a_key_in_common(threshold):
    rng = np.random.default_rng(1)
    for _ in range(400):
        common = int(rng.integers(1, 300))
        most = int(common / threshold) - common
        a = int(rng.integers(0, most + 1))
        values = rng.integers(0, 1 << 63, common + most, dtype=np.uint64)
        x, y = np.sort(values[: common + a]), np.sort(np.append(values[:common], values[common + a : common + most]))
        if len(np.union1d(x, y)) * threshold <= common and not np.array_equal(x, y):
            assert np.intersect1d(ngram_join.part_keys(x, threshold), ngram_join.part_keys(y, threshold)).size


class Held:
    """Stands for the filter of shared keys: it holds the keys of one set."""

    def __init__(self, keys):
        self.keys = keys

    def levels(self, items):
        return np.isin(items, self.keys).astype(int)


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.9, 0.95])
def test_sets_are_searched_if_a_link_is_possible(threshold):
    """Two linked sets always keep a common key, at the edge of the threshold too; sets that share a passage keep none."""
    rng = np.random.default_rng(11)
    for size in [*range(1, 60), *range(60, 3000, 97)]:
        base = rng.integers(1, 1 << 63, 2 * size, dtype=np.uint64)
        for gone in {0, 1, int((1 - threshold) * size + 1e-9)}:
            for added in {0, int((size - gone) / threshold - size + 1e-9)}:
                a, b = np.unique(base[:size]), np.unique(base[gone : size + max(added, 0)])
                if len(np.intersect1d(a, b)) / len(np.union1d(a, b)) < threshold or len(a) == len(b) == len(np.intersect1d(a, b)):
                    continue
                found = [ngram_join.keys_to_search(x, threshold, Held(ngram_join.part_keys(y, threshold))) for x, y in ((a, b), (b, a))]
                assert len(np.intersect1d(*found)), (size, gone, added)
    a, b = base[:400], np.concatenate([base[:40], base[1000:1360]])
    assert not len(ngram_join.keys_to_search(np.unique(a), 0.9, Held(ngram_join.part_keys(np.unique(b), 0.9))))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9])
def test_no_linked_set_leaves_its_group(threshold, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMPARED", 500)
    rng = np.random.default_rng(4)
    sets = []
    for size in (1, 5, 30, 60, 70, 300, 700):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in (1, 0.97, 0.9, 0.7, 0.4):
            others = rng.integers(0, 1 << 63, int(size * rng.random() * 0.2), dtype=np.uint64)
            sets.append(np.unique(np.append(base[: max(1, int(size * kept))], others)))
    near = ngram_join.near_others([ngram_join.sketch(x) for x in sets], np.array([len(x) for x in sets]), threshold)
    similar = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    linked = [any(similar(a, b) >= threshold for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)]
    assert not (linked & ~near).any() and 5 < sum(linked)
    assert threshold < 0.5 or not near.all()


def test_only_texts_that_may_link_are_compared_whole(spark, monkeypatch):
    """Texts that share two thirds of their words have keys in common, but no more than that is kept of them."""
    rng, kept = np.random.default_rng(2), {}
    draw = lambda n: [f"w{x}" for x in rng.integers(0, 1 << 40, n)]
    common = draw(400)
    texts = [" ".join(common + draw(200)) for _ in range(30)]
    texts.append(texts[0] + " end")
    store = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda frame, name: kept.setdefault(name, store(frame, name)))
    found = ngram_join.shingle_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.component_id != r.doc_id} == {30}
    assert kept["shingle-sets"].where("shingles is not null").count() == 2
