"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products. Anchors in similar directions share a minimum spanning tree, whose edges
are short. A row's score at a child anchor differs from its score at the parent by the edge's length
times the row's norm at most. So each tree is walked from its root, and only rows that can lie in an
anchor's window of scores are scored again there.

Anchors travel to the rows, some trees at a time; the rows themselves are never shuffled. Every task
keeps the best few hits per anchor, which bounds what it returns however many rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from phraselab.llm.vectors import as_matrix, finite, of_usual_length
from phraselab.operators.ranking import ordered_with_position, top_k_per_group
from phraselab.session import materialize

TREE = 1024  # anchors per tree
TREES = 16  # per pass over the rows
_ROWS = 1024
_EXACT = 2.0 ** 46  # whole numbers up to here, times 100, are exact as doubles


@dataclass
class Tree:
    """Anchors in order of their depth. A parent comes before its children; the root is its own."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray  # distance to the parent
    starts: list[int]  # where each depth begins, and the end


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The minimum spanning tree of some anchors by Euclidean distance, from the first one."""
    squares = (vectors ** 2).sum(axis=1)
    n = len(ids)
    parent, depth = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    nearest, left = np.full(n, np.inf), np.ones(n, dtype=bool)
    at = 0
    for _ in range(n - 1):
        left[at] = False
        apart = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        at = int(np.where(left, nearest, np.inf).argmin())
        if not left[at]:  # distances that are too large to compare
            at = int(left.argmax())
        depth[at] = depth[parent[at]] + 1
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    up = place[parent[order]]
    held = vectors[order]
    return Tree(ids[order], labels[order], held, up, np.linalg.norm(held - held[up], axis=1),
                [*np.flatnonzero(np.diff(depth[order], prepend=-1)).tolist(), n])


class Best:
    """The ``k`` best hits of each slot: highest score first, ties to the smaller id."""

    def __init__(self, slots: int, k: int):
        self.scores = np.full((slots, k), -np.inf)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def beats(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
        """True where a hit comes before the last one that its slot holds."""
        last = self.scores[slot, -1]
        return (score > last) | ((score == last) & (vec_id < self.ids[slot, -1]))

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        if not len(slot):
            return
        k, touched = self.scores.shape[1], np.unique(slot)
        slot = np.concatenate([slot, np.repeat(touched, k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        vec_id = np.concatenate([vec_id, self.ids[touched].ravel()])
        order = np.lexsort((vec_id, -score, slot))
        place = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        order, place = order[place < k], place[place < k]
        self.scores[slot[order], place], self.ids[slot[order], place] = score[order], vec_id[order]


def scores_in_window(tree: Tree, rows: np.ndarray, window, allowed) -> Iterator[tuple]:
    """Walks a tree and yields ``anchors, rows, scores`` of all allowed pairs inside the window.

    ``window(a)`` gives the least and largest score wanted for the anchors ``a``, and ``allowed(a)``
    which rows may meet them. It is asked again at each depth, so it may narrow on the way.
    """
    norms = np.linalg.norm(rows, axis=1)
    if len(norms) and norms.max() * np.linalg.norm(tree.vectors, axis=1).max() >= _EXACT:
        raise ValueError("embeddings are too large for exact scores; scale them down")
    near = np.zeros((len(tree.ids), len(rows)))  # the last known score on the way from the root
    off = np.zeros_like(near)  # how far the score may be from it
    for start, end in zip(tree.starts, tree.starts[1:]):
        a = np.arange(start, end)
        least, most = (x[:, None] for x in window(a))
        near[a] = near[tree.parents[a]]
        off[a] = np.inf if start == 0 else off[tree.parents[a]] + tree.edges[a, None] * norms * (1 + 1e-9)
        wanted = (near[a] + off[a] >= least) & (near[a] - off[a] <= most) & allowed(a)
        if wanted.mean() > 0.05 or start == 0:  # many rows: one matrix product is cheaper
            near[a], off[a] = tree.vectors[a] @ rows.T, 0
            i, j = np.nonzero(wanted & (near[a] >= least) & (near[a] <= most))
        else:
            i, j = np.nonzero(wanted)
            near[a[i], j], off[a[i], j] = np.einsum("ij,ij->i", tree.vectors[a[i]], rows[j]), 0
            inside = (near[a[i], j] >= least[i, 0]) & (near[a[i], j] <= most[i, 0])
            i, j = i[inside], j[inside]
        yield a[i], j, near[a[i], j]


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.iloc[at:at + _ROWS]
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["vector"])


def _positives(forest, k: int):
    """The ``k`` best rows of each anchor's own label."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(len(t.ids), k) for t in forest.value]
        for ids, labels, rows in _tiles(batches):
            for tree, held in zip(forest.value, best):
                allowed = lambda a: (tree.labels[a, None] == labels) & (tree.ids[a, None] != ids)
                window = lambda a: (held.scores[a, -1], np.full(len(a), np.inf))
                for a, j, score in scores_in_window(tree, rows, window, allowed):
                    better = held.beats(a, score, ids[j])
                    held.add(a[better], score[better], ids[j[better]])
        for tree, held in zip(forest.value, best):
            a, place = np.nonzero(held.scores > -np.inf)
            yield pd.DataFrame({"anchor_id": tree.ids[a], "vec_id": held.ids[a, place], "score": held.scores[a, place]})
    return run


def _negatives(forest, positives, k: int, share: int):
    """The ``k`` best rows of other labels in the window below each positive of each anchor.

    ``positives`` holds per tree the ids and scores by anchor and rank; missing ones score NaN.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(scores.size, k) for _, scores in positives.value]
        for ids, labels, rows in _tiles(batches):
            for tree, (_, scores), held in zip(forest.value, positives.value, best):
                count = scores.shape[1]
                known = ~np.isnan(scores)

                def window(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    last = held.scores[:, -1].reshape(-1, count)[a]
                    least = np.where(known[a], np.maximum(last, scores[a] * (share / 100) - 1), np.inf)
                    return least.min(axis=1), np.where(known[a], scores[a], -np.inf).max(axis=1)

                for a, j, score in scores_in_window(tree, rows, window, lambda a: tree.labels[a, None] != labels):
                    for rank in range(count):
                        top = scores[a, rank]
                        slot = a * count + rank
                        hit = (share * top <= 100 * score) & (score <= top) & held.beats(slot, score, ids[j])
                        held.add(slot[hit], score[hit], ids[j[hit]])
        for tree, (named, scores), held in zip(forest.value, positives.value, best):
            slot, place = np.nonzero(held.scores > -np.inf)
            a, rank = np.divmod(slot, scores.shape[1])
            yield pd.DataFrame({"anchor_id": tree.ids[a], "positive_id": named[a, rank], "positive_score": scores[a, rank],
                                "vec_id": held.ids[slot, place], "score": held.scores[slot, place]})
    return run


def _by_anchor(forest: list[Tree], positives: pd.DataFrame, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the positives of each tree, by anchor and rank."""
    out = []
    for tree in forest:
        order = np.argsort(tree.ids)
        mine = positives[positives["anchor_id"].isin(tree.ids)]
        a = order[np.searchsorted(tree.ids[order], mine["anchor_id"])]
        named, scores = np.zeros((len(tree.ids), k), dtype=np.int64), np.full((len(tree.ids), k), np.nan)
        named[a, mine["rank"] - 1], scores[a, mine["rank"] - 1] = mine["vec_id"], mine["score"]
        out.append((named, scores))
    return out


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        share: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for the best positives of each anchor.

    ``vectors`` has ``vec_id, embedding, label``; other columns serve ``is_anchor`` only. Components
    become whole numbers, ``floor(scale * x)``, so that scores are exact and the same on any cluster.
    An anchor's positives are the first ``positives`` other rows of its label. For each, the first
    ``negatives`` rows of other labels are returned whose score is at most the positive's and at least
    ``share`` percent of it. Higher scores come first, ties by the smaller vec_id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows with a
    null id or label, or a vector that is null, has a null or non-finite component or an unusual length,
    take no part. Ids must be unique. Scores of 2 ** 46 or more raise.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           vector.alias("raw"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    whole = F.transform("raw", lambda x: F.floor(x * scale).cast("double"))
    rows = materialize(of_usual_length(
        plain.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("raw")))
        .withColumn("vector", whole).drop("raw")), "labelled-vectors")
    signs = F.array_join(F.transform(F.slice("vector", 1, 16), lambda x: F.when(x > 0, "1").otherwise("0")), "")
    anchors = ordered_with_position(rows.where("anchor").select("vec_id", "label", "vector", signs.alias("signs")),
                                    [F.asc("signs"), F.asc("vec_id")])
    numbered = materialize(anchors.withColumn("tree", F.floor((F.col("position") - 1) / TREE)).drop("signs"), "anchors")
    trees = -(-numbered.count() // TREE)

    found = []
    candidates = rows.select("vec_id", "label", "vector")
    for first in range(0, trees, TREES):
        held = numbered.where(F.col("tree").between(first, first + TREES - 1)).toPandas()  # TREES * TREE anchors at most
        forest = [spanning_tree(g["vec_id"].to_numpy(), g["label"].to_numpy(), as_matrix(g["vector"]))
                  for _, g in held.groupby("tree")]
        shared = spark.sparkContext.broadcast(forest)
        near = top_k_per_group(candidates.mapInPandas(_positives(shared, positives), "anchor_id long, vec_id long, score double"),
                               ["anchor_id"], [F.desc("score"), F.asc("vec_id")], positives).toPandas()
        known = spark.sparkContext.broadcast(_by_anchor(forest, near, positives))
        hits = candidates.mapInPandas(
            _negatives(shared, known, negatives, share),
            "anchor_id long, positive_id long, positive_score double, vec_id long, score double")
        found.append(materialize(top_k_per_group(
            hits, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("vec_id")], negatives), "hard-negatives"))
    schema = "anchor_id long, positive_id long, positive_score double, vec_id long, score double, rank int"
    out = found[0] if found else spark.createDataFrame([], schema)
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                      F.col("positive_score").cast("long").alias("positive_score"),
                      F.col("score").cast("long").alias("negative_score"))
