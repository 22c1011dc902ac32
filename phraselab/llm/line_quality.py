"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence is what it looks like and what the lines before and
after it look like; neighbouring labels influence each other through learned transitions.
Forward and backward passes give each line's probability of being good, and the mean over
lines, weighted by their length, gives the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.llm.words import id_and_text, releasing, with_null_ids

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?!")
_LOUD = b"!?"
FEATURES = 8


def line_features(line: str) -> tuple[float, ...]:
    """What one line looks like: shares of symbols, capitals, digits and repeats, and length."""
    raw = line.encode("utf-8", "surrogatepass")
    size = max(len(raw), 1)
    words = raw.split()
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    n = max(len(words), 1)
    return (1.0, min(10 * share(_SYMBOLS), 2), min(4 * share(_UPPER), 2), min(10 * share(_DIGITS), 2),
            min(10 * share(_LOUD), 2), 1 - len(set(words)) / n if words else 0.0,
            sum(a == b for a, b in zip(words, words[1:])) / n, np.log1p(len(words)) / 5)


def _document(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of the lines with content, and the lines' lengths; an empty text is one line."""
    lines = [x for x in (text or "").split("\n") if x.strip()] or [""]
    return np.array([line_features(x) for x in lines]), np.array([max(len(x), 1) for x in lines], float)


def _with_neighbours(x: np.ndarray) -> np.ndarray:
    none = np.zeros((1, x.shape[1]))
    return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none])])


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``scores`` holds each line's score for good over bad, ``lengths`` the chains' numbers of
    lines, ``moves[a, b]`` the score of label b after a. Returns each line's probability of good
    and the expected number of each move.
    """
    order = np.argsort(-lengths, kind="stable")
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order]
    sizes = lengths[order]
    state = np.stack([np.zeros(len(scores)), scores], axis=1)
    ahead, back = state.copy(), np.zeros_like(state)
    live = [first[sizes > t] + t for t in range(int(sizes[0]) if len(sizes) else 0)]
    for at in live[1:]:
        ahead[at] += _log_sum(ahead[at - 1][:, :, None] + moves, 1)
    for at in reversed(live[1:]):
        back[at - 1] = _log_sum(moves + (state[at] + back[at])[:, None, :], 2)
    joint = ahead + back
    good = 1 / (1 + np.exp(np.clip(joint[:, 0] - joint[:, 1], -500, 500)))
    expected = np.zeros((2, 2))
    inner = np.concatenate(live[1:]) if len(live) > 1 else np.empty(0, np.int64)
    if len(inner):
        pair = ahead[inner - 1][:, :, None] + moves + (state[inner] + back[inner])[:, None, :]
        pair = pair.reshape(-1, 4)
        expected = np.exp(pair - _log_sum(pair, 1)[:, None]).sum(axis=0).reshape(2, 2)
    return good, expected


@dataclass
class LineModel:
    """Weights of a line's evidence, of label changes, and of the final calibration."""
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability of good, per document."""
        lengths = np.array([len(x) for x, _ in docs])
        good, _ = marginals(np.concatenate([_with_neighbours(x) @ self.weights for x, _ in docs]), lengths, self.moves)
        size = np.concatenate([s for _, s in docs])
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        return np.add.reduceat(good * size, first) / np.add.reduceat(size, first)

    def score(self, docs) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (2 * self.raw(docs) - 1) + self.offset)))


def _ascend(step, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Adam on a gradient function."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, rounds + 1):
        g = step(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 2,
        rounds: int = 120) -> LineModel:
    """Maximum likelihood from labelled documents.

    Every line starts with its document's label. Then, as a bad document may have good lines,
    lines of bad documents that the model holds to be good are relabelled and it is fitted
    again. The final logistic step maps the mean probability to the share of good documents.
    """
    lengths = np.array([len(x) for x, _ in docs])
    x = np.concatenate([_with_neighbours(f) for f, _ in docs])
    owner = np.repeat(labels, lengths).astype(int)
    inner = np.ones(len(x), dtype=bool)
    inner[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = False
    inner = np.flatnonzero(inner)
    y, theta = owner.copy(), np.zeros(x.shape[1] + 4)
    for _ in range(passes):
        seen = np.bincount(2 * y[inner - 1] + y[inner], minlength=4)

        def gradient(t: np.ndarray) -> np.ndarray:
            good, moves = marginals(x @ t[:-4], lengths, t[-4:].reshape(2, 2))
            return np.concatenate([x.T @ (y - good), seen - moves.ravel()]) / len(x) - 1e-3 * t
        theta = _ascend(gradient, theta, rounds, 0.1)
        good, _ = marginals(x @ theta[:-4], lengths, theta[-4:].reshape(2, 2))
        y = np.where((owner == 0) & (good > 0.5), 1, owner)
    model = LineModel(theta[:-4], theta[-4:].reshape(2, 2))
    z = 2 * model.raw(docs) - 1
    miss = lambda t: labels - 1 / (1 + np.exp(-(t[0] * z + t[1])))
    model.slope, model.offset = _ascend(lambda t: np.array([(miss(t) * z).mean(), miss(t).mean()]) - 1e-3 * t,
                                        np.zeros(2), 400, 0.1)
    return model


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_document(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [x.ravel() for x, _ in found],
                            "size": [s for _, s in found]})


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> LineModel:
    """Fits the model on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id, quality``; rows with a null are left out. The sample takes the
    labels in the order of a hash of doc_id, up to half of each kind where there are enough.
    Only line features of these documents reach the driver. Without documents of both kinds
    the model gives every document the same score.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality")).dropna()
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    parts = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
             for q in (0, 1)]
    chosen = {r["doc_id"]: r["quality"] for r in parts[0].unionByName(parts[1]).collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids), "doc_id")
            .mapInPandas(_lines, "doc_id long, x array<double>, size array<double>").orderBy("doc_id").collect())
    found = [(np.array(r["x"]).reshape(-1, FEATURES), np.array(r["size"])) for r in rows]
    marks = np.array([chosen[r["doc_id"]] for r in rows])
    if len(set(marks.tolist())) < 2:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    return fit(found, marks)


def _score(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, scores = batch.pop("text").tolist(), []
            for at in range(0, len(texts), 512):
                scores.append(model.value.score([_document(t) for t in texts[at:at + 512]]))
            yield batch.assign(score=np.concatenate(scores) if scores else np.empty(0))
    return run


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every document, from its whole ``text`` alone.

    ``score`` is near 1 for good documents. Null and empty texts count as one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_null_ids(id_and_text(docs).mapInPandas(releasing(_score(shared)), "doc_id long, score double"))
