"""Embedding groups against comparing all pairs."""

import numpy as np

from brisa.llm import embedding_dedup


def rows():
    """Made-up vectors: clusters, near copies around the threshold, copies, other lengths and invalid ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 300, 300)] + rng.normal(size=(300, 16)) * rng.uniform(0.05, 0.45, (300, 1))
    found = [v.tolist() for v in np.concatenate([base, near, near[:40], near[:9] * 3.0, np.repeat(base[:1], 60, axis=0)])]
    found += [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [1.0] * 15]
    found += [[1e200] * 16, [1e-200] * 16, [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0]]
    order = rng.permutation(len(found))
    return [(int(k), v) for k, v in zip(order, found)]


def expected(data, threshold=0.95):
    ok = [(k, np.array(v, float) / max(map(abs, v))) for k, v in data if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {k: set() for k, _ in data}
    for length in {len(v) for _, v in ok}:
        ids = [k for k, v in ok if len(v) == length]
        m = np.array([v / np.linalg.norm(v) for _, v in ok if len(v) == length])
        for i, j in zip(*np.nonzero(m @ m.T >= threshold)):
            if i != j:
                links[ids[i]].add(ids[j])
    component = {}
    for k in sorted(links):
        reached = [k] if k not in component else []
        while reached:
            x = reached.pop()
            if x not in component:
                component[x] = k
                reached += links[x]
    return sorted((k, len(v), component[k], component[k] == k) for k, v in links.items())


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RESIDENTS", 20)
    monkeypatch.setattr(embedding_dedup, "VISITORS", 50)
    data = rows()
    frame = spark.createDataFrame([(k, v, 1) for k, v in data], "vec_id long, embedding array<double>, node int").repartition(3)
    found = embedding_dedup.vector_groups(frame, reach=1.0)
    assert sorted(map(tuple, found.collect())) == expected(data)


def test_default_reach_finds_nearly_all_links(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    found = {r.vec_id: r.n_links for r in embedding_dedup.vector_groups(table).collect()}
    exact = {r[0]: r[1] for r in expected([(r.vec_id, r.embedding) for r in table.collect()])}
    assert all(found[k] <= n for k, n in exact.items()) and sum(found.values()) >= 0.99 * sum(exact.values())


def test_no_vectors(spark):
    assert embedding_dedup.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
