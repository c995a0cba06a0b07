"""Ranks against a direct solution of the equations, and connections against a plain search."""

import numpy as np
import pytest

from brisa.operators.network import node_ranks, one_stop_pairs
from brisa.plans import route_network
from brisa.plans.route_queries import normalized_route_counts


def solved(edges, damping=0.85):
    names = sorted({x for a, b, _ in edges for x in (a, b)})
    at = {x: i for i, x in enumerate(names)}
    n = len(names)
    moves = np.zeros((n, n))
    for a, b, w in edges:
        moves[at[b], at[a]] += w
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    ranks = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    return dict(zip(names, ranks))


RING = [(f"n{k:02d}", f"n{(k + 1) % 30:02d}", 1) for k in range(30)]
GRAPHS = {
    "dead end": [("a", "b", 3), ("b", "c", 1), ("a", "c", 1)],
    "self loop only": [("a", "a", 5)],
    "two islands": [("a", "b", 1), ("b", "a", 1), ("c", "d", 7), ("d", "e", 2)],
    "slow ring": RING + [("n00", "out", 5)],
    "star": [(f"s{k}", "hub", k + 1) for k in range(20)] + [("hub", "s3", 2)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_ranks_solve_the_equations(spark, name):
    edges = spark.createDataFrame(GRAPHS[name], "source string, target string, weight long")
    found = {r.node: r["rank"] for r in node_ranks(edges).collect()}
    want = solved(GRAPHS[name])
    assert found.keys() == want.keys()
    assert all(found[x] == pytest.approx(want[x], rel=1e-6) for x in want)
    assert sum(found.values()) == pytest.approx(1)


def test_no_edges(spark):
    edges = spark.createDataFrame([], "source string, target string, weight long")
    assert node_ranks(edges).count() == 0 and one_stop_pairs(edges).count() == 0


@pytest.mark.parametrize("table", ["sf_small", "odd"])
def test_city_hub_rank(spark, request, table):
    base = request.getfixturevalue(table)
    counts = [tuple(r) for r in normalized_route_counts(spark, base).collect()]
    want = solved(counts)
    rows = route_network.city_hub_rank(spark, base).collect()
    assert len(rows) == len(want)
    for row in rows:
        assert row["rank"] == pytest.approx(want[row.city], rel=1e-5)
        assert row.departures == sum(n for a, _, n in counts if a == row.city)
        assert row.arrivals == sum(n for _, b, n in counts if b == row.city)


@pytest.mark.parametrize("pairs_per_part", [1, 50, 1_000_000])
def test_connections_with_hubs_split_at_any_size(spark, pairs_per_part):
    rng = np.random.default_rng(1)
    nodes = [f"c{k}" for k in range(25)]
    draws = {(str(rng.choice(nodes[:4] if rng.random() < 0.5 else nodes)), str(rng.choice(nodes))) for _ in range(120)}
    edges = {pair: int(rng.integers(1, 5)) for pair in sorted(draws)}
    want = {}
    for (a, b), n in edges.items():
        for (c, d), m in edges.items():
            if b == c and len({a, b, d}) == 3 and (a, d) not in edges:
                want.setdefault((a, d), []).append((-min(n, m), b, n, m))
    rows = one_stop_pairs(spark.createDataFrame([(*k, n) for k, n in edges.items()], "source string, target string, weight long"), pairs_per_part)
    found = {(r.source, r.target): (r.stops, r.stop, r.first_weight, r.second_weight) for r in rows.collect()}
    assert found == {k: (len(v), *min(v)[1:]) for k, v in want.items()}
