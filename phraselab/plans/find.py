"""The phrase finder: raw count rows to phraseness and informativeness scores.

Plan: scan both count tables -> validate, key and drop stop words -> one aggregate per
key (partial aggregation before the shuffle) -> write the count table once as Parquet in
the shared checkpoint folder, partitioned by class, which four consumers read (the word
lookups read only the word partition) -> one global aggregate for the six totals
(collected as one row) -> two lookups of word counts -> a projection that computes the
scores with the totals as literals.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS
from phraselab.operators.counting import TOTAL_NAMES, corpus_totals, ngram_counts
from phraselab.operators.joins import DEFAULT_BROADCAST_ROWS
from phraselab.operators.scoring import phrase_features, score_features
from phraselab.session import materialize as write_table


class NoWordsError(ValueError):
    """There are phrases to score but no words."""


@dataclass
class CountedCorpus:
    """A count table (ngram, n, fg, bg) with its six totals collected as one row."""

    counts: DataFrame
    totals: dict

    @property
    def v1(self) -> int:
        return int(self.totals["v1"])

    @property
    def v2(self) -> int:
        return int(self.totals["v2"])

    def totals_frame(self) -> DataFrame:
        spark = self.counts.sparkSession
        return spark.createDataFrame([tuple(int(self.totals[n]) for n in TOTAL_NAMES)],
                                     ", ".join(f"{n} bigint" for n in TOTAL_NAMES))


COUNT_TABLE_SCHEMA = "ngram string, fg bigint, bg bigint, n int"


def materialize_counts(counts: DataFrame) -> DataFrame:
    """The count table written once (partitioned by class) and read back."""
    return write_table(counts.select("ngram", "n", "fg", "bg"), "counts", ["n"],
                       COUNT_TABLE_SCHEMA)


def collect_totals(counts: DataFrame) -> dict:
    """The six corpus totals of a count table, as one collected row."""
    row = corpus_totals(counts).first()
    return {n: int(row[n]) for n in TOTAL_NAMES}


def _total_metrics() -> list[Column]:
    uni, bi = F.col("n") == 1, F.col("n") == 2
    out = []
    for cls, k in ((uni, "1"), (bi, "2")):
        out += [F.count_if(cls).alias(f"v{k}"),
                F.try_sum(F.when(cls, F.col("fg"))).alias(f"c{k}"),
                F.try_sum(F.when(cls, F.col("bg"))).alias(f"b{k}")]
    return out


def _totals_from_metrics(m: dict) -> dict:
    totals = {}
    for k in ("1", "2"):
        totals[f"v{k}"] = int(m[f"v{k}"])
        for name in (f"c{k}", f"b{k}"):
            if m[name] is None and m[f"v{k}"] > 0:
                raise ArithmeticError(f"64-bit overflow while summing the total {name}")
            totals[name] = int(m[name] or 0)
    return {n: totals[n] for n in TOTAL_NAMES}


def count_corpus(rows: DataFrame, stopwords: Iterable[str] | None = DEFAULT_STOPWORDS,
                 is_fg: Column | None = None, lower: bool = False,
                 materialize: bool = True) -> CountedCorpus:
    """Counts every surviving n-gram and the corpus totals.

    With ``materialize`` the count table is written once to the shared checkpoint folder,
    so both word lookups read it instead of rescanning the raw rows, and the six totals
    are observed as metrics of that same write (no second pass over the counts).
    """
    counts = ngram_counts(rows, stopwords=stopwords, is_fg=is_fg, lower=lower)
    return counted(counts, materialize=materialize)


def counted(counts: DataFrame, materialize: bool = False) -> CountedCorpus:
    """Wraps a count table (ngram, n, fg, bg) with its totals.

    With ``materialize`` the table is written once and the totals are observed as metrics
    of that write; otherwise they are one global aggregate over ``counts``.
    """
    if not materialize:
        return CountedCorpus(counts, collect_totals(counts))
    observation = Observation("corpus_totals")
    written = materialize_counts(counts.observe(observation, *_total_metrics()))
    return CountedCorpus(written, _totals_from_metrics(observation.get))


def features_of(corpus: CountedCorpus, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The six counts of every phrase of a counted corpus."""
    return phrase_features(corpus.counts, corpus.v1, corpus.v2, broadcast_rows=broadcast_rows)


def scores_of(corpus: CountedCorpus, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores of every phrase of a counted corpus, with the feature columns named by ``keep``.

    Raises when phrases exist but no word survived, since the word model is then empty.
    """
    t = corpus.totals
    if t["v2"] > 0 and t["c1"] + t["v1"] == 0:
        raise NoWordsError("no word counts survived, so the foreground word model is empty")
    return score_features(features_of(corpus, broadcast_rows), t, keep)


def find_phrases(rows: DataFrame, stopwords: Iterable[str] | None = DEFAULT_STOPWORDS,
                 is_fg: Column | None = None, lower: bool = False,
                 materialize: bool = True,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(phrase, score, phraseness, informativeness) for every phrase of the count rows.

    ``rows`` has the columns ngram, year and match_count. ``is_fg`` picks the foreground
    rows (default: year 1960); ``lower`` folds case before the stop-word test and grouping.
    """
    corpus = count_corpus(rows, stopwords=stopwords, is_fg=is_fg, lower=lower,
                          materialize=materialize)
    return scores_of(corpus, broadcast_rows)


def top_k(scores: DataFrame, k: int = 20, by: str = "score") -> DataFrame:
    """The first ``k`` rows by ``by`` descending, then phrase ascending, with rank 1..k.

    Planned as a per-task top-k followed by one small merge (TakeOrderedAndProject).
    """
    top = scores.orderBy(F.col(by).desc(), F.col("phrase").asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col("phrase").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "phrase", by)
