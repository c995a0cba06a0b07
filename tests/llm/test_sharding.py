"""Laws of shards: even bytes, groups kept together, slots without gaps."""

from collections import defaultdict
from zlib import crc32

import numpy as np

from brisa.llm import sharding


def test_differencing_beats_dealing_in_turn():
    rng = np.random.default_rng(2)
    loads = np.zeros((500, 7), np.int64)
    loads[:, 0] = rng.pareto(1.5, 500) * 1000 + 1
    part = sharding.differencing(loads)[:, 0]
    sums = np.bincount(part, loads[:, 0], 7)
    assert sums.max() - sums.min() <= max(3, loads.max() - sums.mean() + 3)


def test_places(odd_docs, no_docs):
    rows = sharding.shard_places(odd_docs, 4).collect()
    texts = sorted(crc32((r.text or "").encode()) for r in odd_docs.collect())
    assert sorted(r.text_crc32 for r in rows) == texts
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_places(no_docs, 4).count() == 0


def test_even_bytes_with_a_huge_group(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_GROUPS", 300)
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, repeat('copy ', 60), concat('t', cast(id % 900 as string), repeat('x', cast(id % 900 as int)))) as text")
    rows = sharding.shard_places(docs, 8).collect()
    size, shards, group = defaultdict(int), defaultdict(set), defaultdict(int)
    for r in rows:
        size[r.shard] += r.size
        shards[r.text_crc32].add(r.shard)
        group[r.text_crc32] += r.size
    mean = sum(size.values()) / 8
    assert max(size.values()) - min(size.values()) < 0.01 * mean
    assert all(len(s) == 1 or group[k] > mean / 4 for k, s in shards.items())


def test_even_bytes_with_a_long_text_among_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_GROUPS", 200)
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "if(id = 0, repeat('long ', 30000), concat('t', cast(id as string), repeat('x', cast(id % 800 as int)))) as text")
    size = defaultdict(int)
    for r in sharding.shard_places(docs, 8).collect():
        size[r.shard] += r.size
    assert max(size.values()) - min(size.values()) < 0.01 * sum(size.values()) / 8


def test_copies_that_fit_into_a_shard_stay_together(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "if(id < 150, repeat('copy ', 200), concat('t', cast(id as string), repeat('x', cast(id % 800 as int)))) as text")
    size, shards = defaultdict(int), defaultdict(set)
    for r in sharding.shard_places(docs, 8).collect():
        size[r.shard] += r.size
        shards[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert max(size.values()) - min(size.values()) < 0.01 * sum(size.values()) / 8
