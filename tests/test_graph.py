"""Connected components and PageRank against direct computations on small made-up graphs."""

from __future__ import annotations

import numpy as np
import pytest

from feedlake.operators.graph import connected_components, pagerank

# A chain (long diameter), a triangle, a pair and a lone node.
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "g"), ("x", "y"), ("y", "z"), ("z", "x"), ("p", "q")]
NODES = sorted({n for e in EDGES for n in e} | {"solo"})


def test_components(spark):
    v = spark.createDataFrame([(n,) for n in NODES], "node string")
    e = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(v, e).collect()}
    expected = {}
    for group in ("abcdefg", "xyz", "pq"):
        for n in group:
            expected[n] = (min(group), len(group))
    expected["solo"] = ("solo", 1)
    assert got == expected


def test_pagerank_solves_the_linear_system(spark):
    weighted = [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("c", "d", 5), ("x", "y", 1)]
    e = spark.createDataFrame(weighted, "src string, dst string, weight bigint")
    got = {r.node: r.score for r in pagerank(e).collect()}
    names = sorted({n for a, b, _ in weighted for n in (a, b)})
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b, x in weighted:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = x
    m = w / w.sum(axis=0, keepdims=True)
    d, n = 0.85, len(names)
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for name in names:
        assert got[name] == pytest.approx(exact[idx[name]], abs=1e-11)


def test_a_long_shuffled_chain_is_one_component(spark):
    order = np.random.default_rng(4).permutation(1000).tolist()
    chain = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in [*order, 5000]], "node long")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, chain).collect()}
    assert got == {**{n: (0, 1000) for n in order}, 5000: (5000, 1)}
