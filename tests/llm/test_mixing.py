"""Laws of a mix: targets, whole documents, repeatability, random shards."""

from collections import Counter, defaultdict

import pytest

from brisa.llm import mixing
from tests.llm.conftest import words


def targets(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in free}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return out


def test_each_source_meets_its_target(odd_docs):
    rows = mixing.mixing_plan(odd_docs).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.mix.size == len(words(r.text)) and len(r.mix.draws) <= 2
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * len(r.mix.draws)
        largest[r.source] = max(largest[r.source], r.mix.size)
    wanted = targets(sizes, (5, 2, 1), 1.5, 2)
    for r in rows:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(wanted[r.source])
        assert abs(taken[r.source] - wanted[r.source]) <= largest[r.source]
    again = mixing.mixing_plan(odd_docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_shards_hold_disjoint_shares_of_all_sources(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "if(id % 3 = 0, 'a', 'b') as source")
    shards = defaultdict(Counter)
    for r in mixing.mixing_plan(docs, weights=(1, 1), share=1.0, shards=6).collect():
        for draw in r.mix.draws:
            shards[draw.shard][r.source] += 1
    assert sorted(shards) == list(range(6))
    assert all(600 < sum(c.values()) < 1400 and c["a"] > 100 and c["b"] > 100 for c in shards.values())


def test_sources_of_few_documents_come_near_their_targets(spark):
    docs = spark.range(400).selectExpr(
        "id as doc_id", "repeat('w ', cast(20 + pmod(xxhash64(id), 900) as int)) as text", "concat('s', cast(sqrt(id) as int)) as source")
    taken, target = Counter(), {}
    for r in mixing.mixing_plan(docs).collect():
        taken[r.source] += r.mix.size * len(r.mix.draws)
        target[r.source] = r.mix.target
    near = [s for s in target if abs(taken[s] - target[s]) <= 0.01 * target[s]]
    assert len(near) >= len(target) - 3  # sources of one to five documents have few sums to choose from


def test_shards_grow_with_the_mix_and_no_task_holds_two(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "if(id % 3 = 0, 'a', 'b') as source")
    sizes = []
    for part_words in (45_000, 5_000, 500):
        rows = mixing.mixing_plan(docs, part_words=part_words).selectExpr("doc_id", "explode(mix.draws) as draw").collect()
        sizes.append(len({r.draw.shard for r in rows}))
        shard_of = {r.draw.part: r.draw.shard for r in rows}
        assert all(shard_of[r.draw.part] == r.draw.shard for r in rows)
    assert sizes == [1, 3, 10]
    parts = mixing.mixed_rows(docs, part_words=5_000).selectExpr("spark_partition_id() as p").groupBy("p").count().collect()
    assert len(parts) == 9 and max(r["count"] for r in parts) < 1000


def test_mixed_rows_repeat_whole_documents(odd_docs, no_docs):
    planned = Counter((r.doc_id, r.text) for r in mixing.mixing_plan(odd_docs).collect() for _ in r.mix.draws)
    rows = mixing.mixed_rows(odd_docs)
    assert Counter((r.doc_id, r.text) for r in rows.collect()) == planned
    assert rows.columns == odd_docs.columns
    assert mixing.mixing_plan(no_docs).count() == 0 and mixing.mixed_rows(no_docs).count() == 0
