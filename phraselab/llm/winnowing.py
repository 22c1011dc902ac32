"""Winnowed fingerprints: few hashes per text that every long enough shared passage keeps.

Of each window of consecutive k-gram hashes the smallest is kept. Two texts that share
``k + window - 1`` consecutive words therefore share a fingerprint at the same place of the
passage.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

from phraselab.llm.words import sequence_hashes

# Bytes that are no part of a word become spaces; A-Z become a-z; bytes from 0x80 up stay.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def fingerprints(ids: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes kept from a sequence of word ids.

    Id 0 is a word that cannot match; no k-gram with one is kept. A sequence with fewer than
    ``window`` k-grams keeps its smallest.
    """
    n = len(ids) - k + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = np.concatenate([[0], np.cumsum(ids != 0)])
    at = np.flatnonzero(known[k:] - known[:-k] == k)
    hashes = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    if len(at):
        grams = np.zeros(len(at), dtype=np.uint64)
        for i in range(k):
            grams = sequence_hashes(grams ^ ids[at + i].astype(np.uint64), 1)
        hashes[at] = grams
    width = min(window, n)
    low = hashes[:n - width + 1].copy()
    for i in range(1, width):
        np.minimum(low, hashes[i:n - width + 1 + i], out=low)
    # kept: a k-gram that is the smallest of at least one window that covers it
    most = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        np.maximum(most[i:n - width + 1 + i], low, out=most[i:n - width + 1 + i])
    kept = at[hashes[at] == most[at]]
    return kept, hashes[kept]


class PassageIndex:
    """Inverted index from fingerprints to places in a bounded set of reference texts.

    ``own_window`` gives the window of a reference text of so many words, where it is to be wider than
    that of the searched texts: a narrower window keeps all that a wider one does, so no passage is lost.
    """

    def __init__(self, texts: list[str | None], k: int, window: int, own_window: Callable[[int], int] | None = None):
        self.k, self.window = k, window
        self.vocabulary: dict[bytes, int] = {}
        add = self.vocabulary.setdefault
        self.texts = [np.array([add(w, len(self.vocabulary) + 1) for w in words_of(t)], dtype=np.int64)
                      for t in texts]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for i, ids in enumerate(self.texts):
            for at, h in zip(*fingerprints(ids, k, own_window(len(ids)) if own_window else window)):
                self.places.setdefault(int(h), []).append((i, int(at)))
        self.hashes = np.array(sorted(self.places), dtype=np.uint64)

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Word ids, 0 for words that no reference text has."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int64, count=len(words))

    def candidates(self, ids: np.ndarray):
        """Shared fingerprints as (place in ``ids``, reference text, place in it)."""
        if not len(self.hashes):
            return
        kept, hashes = fingerprints(ids, self.k, self.window)
        found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        for q, h in zip(*(x[self.hashes[found] == hashes].tolist() for x in (kept, hashes))):
            for item, p in self.places[h]:
                yield q, item, p


def batches_of(texts, limit: int = 1 << 20):
    """Groups of consecutive texts with about ``limit`` characters: (first index, word lists)."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(words_of(text))
        size += len(text or "")
        if size >= limit:
            yield first, held
            first, size, held = i + 1, 0, []
    if held:
        yield first, held
