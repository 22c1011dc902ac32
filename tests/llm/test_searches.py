"""Searches over embeddings and words against brute force. All vectors and words are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phraselab.llm import hard_negatives, nearest, spelling

ODD = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def vectors(spark, rows, labels=None):
    """Embeddings with extra columns whose names clash with results."""
    labels = labels or [0] * len(rows)
    return spark.createDataFrame([(i, v, b, "x", 1) for i, (v, b) in enumerate(zip(rows, labels))],
                                 "vec_id long, embedding array<double>, label int, rank string, score int")


def brute_nearest(rows, queries, k):
    out = {}
    for q in queries:
        near = sorted((-sum(a * b for a, b in zip(rows[q], r)), i) for i, r in enumerate(rows) if i != q and r is not None)
        out[q] = [(i, -s) for s, i in near[:k]]
    return out


@pytest.mark.parametrize("tile", [nearest.TILE, 40])
def test_neighbours_equal_brute_force_when_all_parts_are_visited(spark, monkeypatch, tile):
    monkeypatch.setattr(nearest, "PART_ROWS", 60)
    monkeypatch.setattr(nearest, "TILE", tile)
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(260, 8)) * rng.uniform(0.2, 3, size=(260, 1))).tolist()
    rows += [rows[7]] * 30 + [[0.0] * 8] + ODD
    usable = [r if i < 290 else None for i, r in enumerate(rows)]
    got = nearest.nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 5 == 0, 6, recall=1.0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    want = brute_nearest(usable, range(0, 290, 5), 6)
    assert found.keys() == want.keys()
    # parts are chosen by what some queries need, so single neighbours may be missed
    same = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert same >= 0.97 * sum(map(len, want.values()))
    for q, hits in found.items():
        assert hits == sorted(hits, key=lambda h: (-h[1], h[0]))
        assert all(s == pytest.approx(float(np.dot(rows[q], rows[i])), abs=1e-12) for i, s in hits)


def test_small_tables_give_all_neighbours(spark):
    rows = [[1.0, 0.0], [1.0, 0.0], [0.5, 0.5], [0.0, -1.0]]
    got = nearest.nearest_neighbours(vectors(spark, rows), F.col("vec_id") == 1, 20).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 0, 1.0), (2, 2, 0.5), (3, 3, 0.0)]
    assert nearest.nearest_neighbours(vectors(spark, rows).limit(0), F.lit(True)).collect() == []


def test_clustered_vectors_need_few_parts():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(16, 24))
    x = nearest._unit(centres[rng.integers(0, 16, 2000)] + rng.normal(size=(2000, 24)) * 0.2)
    weights = nearest.learn_router(x, 8)
    near = nearest.neighbour_graph(x, 10)
    part = nearest._by_chance(x, weights)[:, 0]
    assert (part[near] == part[:, None]).mean() > 0.9
    assert np.bincount(nearest.balanced_parts(x, near, 8)).max() <= -(-2000 * 21 // 160)


def brute_negatives(rows, labels, anchors):
    whole = [None if v is None else [int(np.floor(256 * x)) for x in v] for v in rows]
    ids = [i for i, v in enumerate(whole) if v is not None and labels[i] is not None]
    out = set()
    for a in anchors:
        if a not in ids:
            continue
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in ids if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(hard, start=1)}
    return out


@pytest.mark.parametrize("tree,trees", [(1024, 16), (7, 2)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree, trees):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "TREES", trees)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = (centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 8)) * 0.15).tolist() + [[0.0] * 8] * 2
    rows += [rows[0]] * 60 + ODD
    labels = [int(x) for x in rng.integers(0, 3, len(rows))]
    labels[4] = labels[40] = None
    usable = [v if i < 362 else None for i, v in enumerate(rows)]
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows, labels), F.col("vec_id") % 4 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_negatives(usable, labels, range(0, 368, 4))


def test_no_anchors_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(vectors(spark, [[1.0, 2.0]] * 3), F.lit(False)).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors(spark, [[1.0]]).limit(0), F.lit(True)).collect() == []


def test_bounds_spare_rows_far_from_the_window():
    rng = np.random.default_rng(4)
    centres = np.eye(8) * 1000
    rows = np.floor(centres[np.arange(800) % 8] + rng.normal(size=(800, 8)) * 5)
    tree = hard_negatives.spanning_tree(np.arange(20), np.zeros(20), rows[np.arange(20) * 8])
    calls = list(hard_negatives.scores_in_window(
        tree, rows, lambda a: (np.full(len(a), 9e5), np.full(len(a), np.inf)), lambda a: np.ones((len(a), len(rows)), bool)))
    assert sum(len(a) for a, _, _ in calls) == 20 * 100
    assert np.diff(tree.starts).sum() == 20 and (tree.parents[1:] < np.arange(1, 20)).all()


def edit_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_forms(counts):
    near = {w: [x for x in counts if edit_one(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("leaf,bucket", [(spelling.LEAF, spelling._BUCKET), (40, 4)])
def test_spelling_forms_equal_brute_force(spark, monkeypatch, leaf, bucket):
    monkeypatch.setattr(spelling, "LEAF", leaf)
    monkeypatch.setattr(spelling, "_BUCKET", bucket)
    rng = random.Random(7)
    words = {"".join(rng.choice("abcdéÿ") for _ in range(rng.randint(5, 9))) for _ in range(500)}
    for w in rng.sample(sorted(words), 150):
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + rng.choice("abz") + w[at:], w[:at] + "x" + w[at + 1:]}
    words |= {"a" * 2500, "a" * 2499, "a" * 1200 + "b" + "a" * 1299, "\U0001f600abcde", "abcde"}
    counts = {w: rng.choice([3, 3, 6, 12, 50, 400]) for w in words}
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()
    assert len(got) == len(counts)
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == brute_forms(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße straße STRAßE Éclair", None, "", "éclair-Éclair éclair's éclair", "ab " * 5000, "zzzzz1zzzzz_zzzzz", "ñandú" * 900]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {"straße": 3, "éclair": 3, "zzzzz": 3}
    assert spelling.spelling_forms(spelling.count_words(docs.limit(0))).collect() == []
