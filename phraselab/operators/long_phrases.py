"""Fixed expressions of any length that recur across documents.

Every run of words without a stop word gives its suffixes. They are dealt by their first two words
and sorted, so that places with the same words lie next to each other. One pass over a task's sorted
suffixes then counts all shared beginnings of any length at once, with one open entry per length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS
from phraselab.operators.documents import segment_words
from phraselab.session import materialize


def _suffixes(documents: DataFrame, stopwords: Iterable[str]) -> DataFrame:
    """(document, suffix): the rest of a run from each of its words on, of two words or more."""
    stop = F.array(*(F.lit(w) for w in stopwords))
    runs = F.split(F.array_join(F.transform("t", lambda w: F.when(F.array_contains(stop, w), "\n").otherwise(w)), " "), "\n")
    words = F.array_remove(F.split("run", " "), "")
    return (segment_words(documents.withColumn("document", F.monotonically_increasing_id()), "document")
            .select("document", F.explode(runs).alias("run")).select("document", words.alias("w")).where(F.size("w") > 1)
            .select("document", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.array_join(
                F.slice("w", i, F.size("w")), " "))).alias("suffix")))


class _Entry:
    """A beginning that the places since ``start`` share: its length in words and what is counted so far."""
    __slots__ = ("length", "start", "documents", "places", "longer")

    def __init__(self, length: int, start: int):
        self.length, self.start = length, start
        self.documents = self.places = self.longer = 0


class _Counter:
    """Counts shared beginnings of suffixes that come in order."""

    def __init__(self, least: int):
        self.least, self.found = least, []
        self.open: list[_Entry] = []
        self.before: list[str] = []
        self.last: dict[int, int] = {}  # each document's last place
        self.at = 0

    def _close(self, shared: int) -> None:
        """Closes entries longer than ``shared`` words and adds their counts to the next shorter one."""
        while self.open and self.open[-1].length > shared:
            done = self.open.pop()
            if shared and (not self.open or self.open[-1].length < shared):
                self.open.append(_Entry(shared, done.start))
            if self.open:
                up = self.open[-1]
                up.documents, up.places = up.documents + done.documents, up.places + done.places
                up.longer = max(up.longer, done.documents)
            if done.documents >= self.least and done.longer < done.documents:
                self.found.append((" ".join(self.before[:done.length]), done.length, done.documents, done.places))

    def add(self, document: int, words: list[str]) -> None:
        shared = 0
        for a, b in zip(self.before, words):
            if a != b:
                break
            shared += 1
        if shared < 2:
            shared = 0
            self.last = {}
        self._close(shared)
        if not self.open or self.open[-1].length < len(words):
            self.open.append(_Entry(len(words), self.at))
        self.open[-1].documents += 1
        self.open[-1].places += 1
        if (seen := self.last.get(document)) is not None:
            # counted twice from the longest beginning on that both places share
            next(e for e in reversed(self.open) if e.start <= seen).documents -= 1
        self.last[document], self.before, self.at = self.at, words, self.at + 1

    def take(self) -> pd.DataFrame:
        found, self.found = self.found, []
        return pd.DataFrame(found, columns=["phrase", "words", "documents", "occurrences"])


def _count(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _Counter(least)
        for batch in batches:
            for document, suffix in zip(batch["document"].tolist(), batch["suffix"].tolist()):
                counter.add(document, suffix.split(" "))
            if counter.found:
                yield counter.take()
        counter._close(0)
        if counter.found:
            yield counter.take()
    return run


def frequent_long_phrases(documents: DataFrame, least: int = 5,
                          stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """(phrase, words, documents, occurrences) of phrases that occur in ``least`` documents or more.

    A phrase is two or more adjacent words of a segment without a stop word. One that a longer
    phrase contains in just as many documents is left out. Null texts have no phrases; equal texts are
    separate documents. A run of n words sends about n * n / 2 words, which punctuation keeps small.
    """
    pair = F.substring_index("suffix", " ", 2)
    found = materialize(
        _suffixes(documents, stopwords).repartition(pair).sortWithinPartitions("suffix")
        .mapInPandas(_count(least), "phrase string, words int, documents long, occurrences long"), "long-phrases")
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inner = found.where("words > 2").select(rest.alias("phrase"), "documents").distinct()
    return found.join(inner, ["phrase", "documents"], "left_anti").select(*found.columns)
