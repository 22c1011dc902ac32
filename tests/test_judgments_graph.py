"""Learned weights and word-graph ranks against independent brute-force solutions."""

import numpy as np
import pytest

from phraselab.operators import graph
from phraselab.plans.batch import find_phrases_job


def _brute_force_weights(x1, x2, y, lam=0.01):
    """Minimises the penalised mean logistic loss by plain gradient descent."""
    def std(v):
        sd = v.std()
        return np.zeros_like(v) if sd == 0 else (v - v.mean()) / sd
    X = np.column_stack([np.ones_like(x1), std(x1), std(x2)])
    w = np.zeros(3)
    for _ in range(200_000):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (p - y) / len(y) + lam * np.array([0.0, w[1], w[2]])
        w -= 0.5 * g
        if np.abs(g).max() < 1e-13:
            break
    return w


def _brute_force_textrank(edges, d=0.85):
    nodes = sorted({a for a, b, _ in edges} | {b for a, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        if a != b:
            w[idx[a], idx[b]] += c
            w[idx[b], idx[a]] += c
    m = w / w.sum(axis=0, keepdims=True)
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


def test_textrank_matches_linear_solve(spark):
    # made-up foreground phrase counts; 'a a' is a self-pair and adds no edge,
    # 'a b' and 'b a' add to the same edge, 'c d e' counts on 'c d'
    rows = [("a b", 5, 0), ("b a", 2, 1), ("b c", 1, 3), ("c d e", 4, 0), ("a a", 9, 0),
            ("d e", 0, 7), ("a c", 3, 0)]
    df = spark.createDataFrame(rows, "ngram string, fg bigint, bg bigint")
    got = {r.word: (r.rank, r.degree) for r in graph.textrank(df).collect()}
    edges = [("a", "b", 7), ("b", "c", 1), ("c", "d", 4), ("a", "c", 3)]
    expect = _brute_force_textrank(edges)
    assert set(got) == set(expect)
    for word, r in expect.items():
        assert got[word][0] == pytest.approx(r, abs=1e-11)
    assert got["a"][1] == 2 and got["d"][1] == 1
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, abs=1e-12)
