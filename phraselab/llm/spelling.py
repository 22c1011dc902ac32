"""Groups spelling variants of words under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into the other. Their
letter counts then differ by two at most, whatever the order of the letters. So words are points with
one coordinate per letter, k-d trees find the points within that distance, and only those pairs are
compared letter by letter.

Every pair of lengths is searched by itself. Frequent lengths are first cut into leaves by the top of
a k-d tree. A word is stored in one leaf and asks in other leaves whose boxes it can reach, so that no
task holds more than a leaf and those who ask there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.session import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAF = 1 << 15
SAMPLE = 1 << 16
_AXES = 32  # a to z have their own; all other letters share the rest
_BUCKET = 256
_CELLS = 1 << 22


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the runs of letters in all texts, A-Z as a-z, with their occurrences.

    Shorter and rarer words are left out. ``docs`` has ``text``; null and empty texts have no words.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate("text", capitals, capitals.lower()), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word, one column per letter or group of letters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    axis = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (_AXES - 26))
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * _AXES + axis, minlength=len(words) * _AXES).reshape(-1, _AXES).astype(np.float64)


def _cut(points: np.ndarray) -> tuple[int, float] | None:
    """The axis with the largest spread and its median; None if all points are equal."""
    axis = int(points.var(axis=0).argmax())
    values = points[:, axis]
    low, high = values.min(), values.max()
    return None if low == high else (axis, min(np.floor(np.median(values)), high - 1))


class Tree:
    """A k-d tree over points with whole coordinates. Its leaves are numbered."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.nodes: list[tuple] = []  # axis, cut, left and right node; or None and the rows of a leaf
        self.leaves = 0
        self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_size: float) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        cut = _cut(points[rows]) if len(rows) > leaf_size else None
        if cut is None:
            self.nodes[at] = (None, self.leaves, rows)
            self.leaves += 1
            return at
        below = points[rows, cut[0]] <= cut[1]
        left = self._grow(points, rows[below], leaf_size)
        self.nodes[at] = (*cut, left, self._grow(points, rows[~below], leaf_size))
        return at

    def reach(self, asked: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each leaf with its rows and the asked points whose distance to its box is at most ``radius``."""
        everything = np.full(asked.shape[1], np.inf)
        stack = [(0, np.arange(len(asked)), np.zeros(len(asked)), -everything, everything)]
        while stack:
            at, rows, apart, low, high = stack.pop()
            if not len(rows):
                continue
            if self.nodes[at][0] is None:
                yield self.nodes[at][1], self.nodes[at][2], rows
                continue
            axis, cut, left, right = self.nodes[at]
            x = asked[rows, axis]
            beyond = np.maximum(0, x - cut) - np.maximum(0, x - high[axis])
            short = np.maximum(0, cut + 1 - x) - np.maximum(0, low[axis] - x)
            new_high, new_low = high.copy(), low.copy()
            new_high[axis], new_low[axis] = cut, cut + 1
            for node, more, box in ((left, beyond, (low, new_high)), (right, short, (new_low, high))):
                near = apart + more <= radius
                stack.append((node, rows[near], (apart + more)[near], *box))


def _codes(words: list[str]) -> np.ndarray:
    """The characters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """True for rows of ``a`` and ``b`` that one inserted, deleted or replaced character turns into each other."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    same_start = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def near_pairs(asked: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the near pairs between words of one length and words of one length."""
    radius = 2 if len(asked[0]) == len(words[0]) else 1
    kind = np.float32 if len(words[0]) < 1000 else np.float64  # products of counts stay exact
    goals, points = letter_counts(asked), letter_counts(words)
    tree, codes, goal_codes = Tree(points, _BUCKET), _codes(words), _codes(asked)
    # one product gives the squared distance: |a|^2 + |b|^2 - 2ab
    one = lambda x: np.ones((len(x), 1))
    squares = lambda x: (x ** 2).sum(axis=1, keepdims=True)
    left = np.hstack([-2 * goals, squares(goals), one(goals)]).astype(kind)
    right = np.hstack([points, one(points), squares(points)]).astype(kind)
    for _, rows, reached in tree.reach(goals, radius):
        step, leaf = max(1, _CELLS // len(rows)), right[rows].T
        for at in range(0, len(reached), step):
            some = reached[at:at + step]
            # of whole differences, only ones and zeros have squares that sum to 2 or less
            i, j = np.divmod(np.flatnonzero((left[some] @ leaf <= radius).ravel()), len(rows))
            i, j = some[i], rows[j]
            size = max(1, _CELLS // codes.shape[1])
            for part in range(0, len(i), size):
                x, y = i[part:part + size], j[part:part + size]
                near = one_edit_apart(goal_codes[x], codes[y])
                yield x[near], y[near]


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """For the words of a leaf and those that ask there: how many near words they meet, and the best one."""
    words, n, asks = (group[c].to_numpy(dtype=t) for c, t in (("word", object), ("n", np.int64), ("asks", bool)))
    order = np.lexsort((np.argsort(np.argsort(words)), -n))  # best form first
    words, n, asks = words[order], n[order], asks[order]
    count, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))

    def note(word: np.ndarray, near: np.ndarray) -> None:
        np.add(count, np.bincount(word, minlength=len(count)), out=count)
        np.minimum.at(best, word, near)

    held, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
    sizes = np.fromiter(map(len, words[asked]), np.int64, len(asked))
    for part in (held, *(asked[sizes == size] for size in np.unique(sizes))) if len(held) else ():
        for i, j in near_pairs(words[part].tolist(), words[held].tolist()):
            note(part[i], held[j])
            if part is not held:
                note(held[j], part[i])
    hit = np.flatnonzero(count)
    return pd.DataFrame({"word": words[hit], "near": count[hit], "form_n": n[best[hit]], "form": words[best[hit]]})


def _places(shared):
    """Where each word is stored and where it asks: ``word, n, size, leaf, asks``.

    Of two leaves of one length, words of the first ask in the second. Words ask in leaves of longer words,
    not of shorter ones. So each pair of words meets once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, lengths = shared.value
        for batch in batches:
            for length, part in batch.groupby(batch["word"].str.len()):
                words, n = part["word"].to_numpy(dtype=object), part["n"].to_numpy()
                points, home = letter_counts(words.tolist()), np.zeros(len(part), dtype=np.int64)
                if length in trees:
                    for leaf, _, rows in trees[length].reach(points, 0):
                        home[rows] = leaf
                yield pd.DataFrame({"word": words, "n": n, "size": length, "leaf": home, "asks": False})
                for size, radius in ((length, 2), (length + 1, 1)):
                    if size in trees:
                        leaves = ((leaf, rows) for leaf, _, rows in trees[size].reach(points, radius))
                    else:
                        leaves = [(0, np.arange(len(part)))] if size in lengths else []
                    for leaf, rows in leaves:
                        rows = rows[home[rows] < leaf] if size == length else rows
                        if len(rows):
                            yield pd.DataFrame({"word": words[rows], "n": n[rows], "size": size, "leaf": leaf, "asks": True})
    return run


def near_words(words: DataFrame) -> DataFrame:
    """How many near words each word has, and the most frequent of them, ties to the first by code point.

    ``words`` has ``word, n``, one row per word, none empty. Returns ``word, near, form, form_n`` for the
    words with a near word.
    """
    spark = words.sparkSession
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().collect()}
    large = [size for size, count in sizes.items() if count > LEAF]
    trees = {}
    if large:  # SAMPLE words, more or less, place the cuts
        total = sum(sizes[s] for s in large)
        sample = words.where(F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE))
        known = sample.select("word").limit(2 * SAMPLE).toPandas()["word"]
        for size, part in known.groupby(known.str.len()):
            trees[size] = Tree(letter_counts(part.tolist()), LEAF * len(part) / sizes[size])
    shared = spark.sparkContext.broadcast((trees, set(sizes)))
    placed = words.select("word", "n").mapInPandas(_places(shared), "word string, n long, size int, leaf int, asks boolean")
    leaves = len(sizes) + sum(t.leaves for t in trees.values())
    found = (placed.repartition(1 + 2 * leaves, "size", "leaf").groupBy("size", "leaf")
             .applyInPandas(_search, "word string, near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("best"))
            .select("word", "near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``word, form`` to the last form: ``word, root``. Each round doubles the distance."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(ahead, "root", "left"), "spelling-roots")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return links


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Groups a table of ``word, n`` by spelling.

    Returns ``word, n, n_near, form, form_n, root``. ``form`` is the near word with the largest n, ties
    to the first by code point, if that is at least ``ratio`` times the word's n; otherwise null. ``root`` is
    where the forms lead in the end, the word itself if it has none. A word without near words has
    ``n_near`` 0. Words of any length take part; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a ratio under 2 would let forms lead in circles")
    held = materialize(words.select("word", F.col("n").cast("long").alias("n")), "word-counts")
    better = F.col("form_n") >= ratio * F.col("n")
    found = materialize(held.join(near_words(held), "word", "left").select(
        "word", "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("form")).alias("form"), F.when(better, F.col("form_n")).alias("form_n")), "spelling-forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
