"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is the elementwise product of
its letters' vectors, each rotated by the letter's place (binding); a text is the sum of its
n-grams (bundling), and a language the sum of its texts. A text gets the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.llm.words import id_and_text, releasing, with_null_ids

DIMENSIONS = 512
NGRAM = 3
_SPACE = 0  # all that is no letter, a run of it once
_PIECE = 1 << 18


class TextEncoder:
    """Bundles the letter n-grams of texts into vectors."""

    def __init__(self, seed: int = 7):
        self.seed = seed
        self.symbols = np.full(0x110000, -1, dtype=np.int32)  # by code point, numbered when first seen
        self.vectors = [self._letter(_SPACE)]

    def _letter(self, code: int) -> np.ndarray:
        return np.random.default_rng([self.seed, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        found = self.symbols[codes]
        if (found < 0).any():
            for code in np.unique(codes[found < 0]).tolist():
                if chr(code).isalpha():
                    self.symbols[code] = len(self.vectors)
                    self.vectors.append(self._letter(code))
                else:
                    self.symbols[code] = _SPACE
            found = self.symbols[codes]
        found = np.concatenate([[_SPACE], found, [_SPACE]])
        return found[np.concatenate([[True], (found[1:] != _SPACE) | (found[:-1] != _SPACE)])]

    def _bundle(self, pieces: list[np.ndarray], owners: list[int], out: np.ndarray) -> None:
        size = len(self.vectors)
        codes = []
        for s in pieces:
            code = np.zeros(len(s) - NGRAM + 1, dtype=np.int64)
            for i in range(NGRAM):
                code = code * size + s[i:i + len(code)]
            codes.append(code)
        owner = np.repeat(np.arange(len(pieces)), [len(c) for c in codes])
        grams, place = self._numbered(np.concatenate(codes), size ** NGRAM)
        counts = np.bincount(owner * len(grams) + place, minlength=len(pieces) * len(grams))
        counts = counts.reshape(len(pieces), len(grams)).astype(np.float32)
        letters = np.array(self.vectors, dtype=np.int8)
        bound = np.ones((len(grams), DIMENSIONS), dtype=np.int8)
        for i in range(NGRAM):
            bound *= np.roll(letters, i, axis=1)[grams % size]
            grams = grams // size
        np.add.at(out, owners, counts @ bound.astype(np.float32))

    @staticmethod
    def _numbered(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        if most > 1 << 22:
            return np.unique(codes, return_inverse=True)
        seen = np.zeros(most, dtype=bool)
        seen[codes] = True
        return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """One vector per text; all zero without a letter. Memory does not grow with a text."""
        out = np.zeros((len(texts), DIMENSIONS))
        pieces, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), _PIECE):
                s = self._symbols(text[max(0, at - NGRAM + 1):at + _PIECE])
                if len(s) < NGRAM:
                    continue
                pieces.append(s)
                owners.append(i)
                size += len(s)
                if size >= _PIECE:
                    self._bundle(pieces, owners, out)
                    pieces, owners, size = [], [], 0
        if pieces:
            self._bundle(pieces, owners, out)
        return out


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    encoder, sums = TextEncoder(), {}
    for batch in batches:
        vectors = encoder.encode(batch["text"].tolist())
        for lang, rows in batch.groupby("lang").indices.items():
            sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0)
    if sums:
        yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per language, from every row of ``text, lang`` in which both are present.

    Each task adds up its own texts; what reaches the driver is one vector per language.
    """
    rows = (docs.select("text", "lang").where("text is not null and lang is not null")
            .mapInPandas(_sums, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", F.col("v.value").alias("vector")).orderBy("lang").collect())
    sums = {r["lang"]: np.array(r["vector"]) for r in rows}
    return {k: v / np.linalg.norm(v) for k, v in sums.items() if v.any()}


def _label(prototypes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, names = TextEncoder(), np.array([*prototypes.value, "und"], dtype=object)
        table = np.array(list(prototypes.value.values())).reshape(-1, DIMENSIONS)
        for batch in batches:
            vectors = encoder.encode(batch.pop("text").tolist())
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ table.T / np.maximum(norms, 1e-12)[:, None]
            cosines = np.hstack([cosines, np.full((len(batch), 1), -2.0)])
            best = np.where(norms > 0, cosines.argmax(axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(batch)), best], 0, 1)
            yield batch.assign(lang_pred=names[best], score=score)
    return run


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole ``text`` alone.

    ``score`` is the cosine with the language's prototype, 0 to 1. A text that is null or has no
    letter, or any text when nothing was learned, gets ``und`` with score 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(prototypes)
    return with_null_ids(id_and_text(docs).mapInPandas(
        releasing(_label(known)), "doc_id long, lang_pred string, score double"))
