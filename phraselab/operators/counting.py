"""Foreground and background counts per n-gram, and the six corpus totals.

Counting is one hash aggregate keyed by the canonical n-gram. Spark combines rows inside
each map task before the shuffle, so a hot n-gram (even one holding a large share of
all rows) travels as one partial row per task, not as all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS, class_of_key
from phraselab.operators.cleaning import drop_stopwords, foreground_year, valid_keyed_rows

TOTAL_NAMES = ("v1", "c1", "b1", "v2", "c2", "b2")
# How the six totals are named in a saved totals file, in file order.
TOTAL_FILE_NAMES = {
    "v1": "unigramVocabSize",
    "c1": "unigramForeGroundCountSize",
    "b1": "unigramBackGroundCountSize",
    "v2": "bigramVocabSize",
    "c2": "bigramForeGroundCountSize",
    "b2": "bigramBackGroundCountSize",
}


def checked_sum(value: Column, what: str) -> Column:
    """A 64-bit sum that raises on overflow whatever the ANSI setting.

    ``try_sum`` yields NULL only on overflow here, because every input value is non-null.
    """
    return F.coalesce(F.try_sum(value),
                      F.raise_error(F.lit(f"64-bit overflow while summing {what}")))


def checked_total(value: Column, what: str) -> Column:
    """:func:`checked_sum` for a global aggregate, where no rows at all gives 0."""
    return F.when(F.count(F.lit(1)) == 0, F.lit(0).cast("bigint")) \
        .otherwise(checked_sum(value, what))


def fold_counts(keyed: DataFrame, is_fg: Column, count_col: str = "match_count",
                fg_agg: str = "sum") -> DataFrame:
    """(ngram, n, fg, bg) from rows carrying ``key``: fg sums foreground rows, bg the rest.

    ``fg_agg='max'`` keeps the largest foreground row of a key instead of the sum, for
    feeds that repeat a key's full foreground count on several rows.
    """
    cnt = F.col(count_col)
    if fg_agg == "sum":
        fg = checked_sum(F.when(is_fg, cnt).otherwise(F.lit(0)), "foreground counts")
    elif fg_agg == "max":
        fg = F.coalesce(F.max(F.when(is_fg, cnt)), F.lit(0).cast("bigint"))
    else:
        raise ValueError("fg_agg must be 'sum' or 'max'")
    return (keyed.groupBy("key")
            .agg(fg.alias("fg"),
                 checked_sum(F.when(is_fg, F.lit(0)).otherwise(cnt), "background counts")
                 .alias("bg"))
            .select(F.col("key").alias("ngram"), class_of_key("key").cast("int").alias("n"),
                    "fg", "bg"))


def ngram_counts(rows: DataFrame, stopwords: Iterable[str] | None = DEFAULT_STOPWORDS,
                 is_fg: Column | None = None, lower: bool = False,
                 fg_agg: str = "sum") -> DataFrame:
    """Counts of every surviving n-gram of both classes: (ngram, n, fg, bg), one row per key.

    ``stopwords=None`` keeps every key. ``lower`` folds case before the stop-word test
    and the grouping.
    """
    keyed = valid_keyed_rows(rows, lower=lower)
    if stopwords is not None:
        keyed = drop_stopwords(keyed, stopwords)
    return fold_counts(keyed, foreground_year() if is_fg is None else is_fg, fg_agg=fg_agg)


def unigram_counts(counts: DataFrame) -> DataFrame:
    """(ngram, fg, bg) of the one-token keys."""
    return counts.where(F.col("n") == 1).select("ngram", "fg", "bg")


def bigram_counts(counts: DataFrame) -> DataFrame:
    """(ngram, fg, bg) of the keys of two or more tokens."""
    return counts.where(F.col("n") == 2).select("ngram", "fg", "bg")


def corpus_totals(counts: DataFrame) -> DataFrame:
    """One row (v1, c1, b1, v2, c2, b2): vocabulary sizes and fg/bg totals per class.

    A global aggregate: each task sends one partial row, so its cost is a scan of counts.
    """
    uni = F.col("n") == 1
    bi = F.col("n") == 2
    zero = F.lit(0).cast("bigint")
    return counts.agg(
        F.count_if(uni).cast("bigint").alias("v1"),
        checked_total(F.when(uni, F.col("fg")).otherwise(zero), "c1").alias("c1"),
        checked_total(F.when(uni, F.col("bg")).otherwise(zero), "b1").alias("b1"),
        F.count_if(bi).cast("bigint").alias("v2"),
        checked_total(F.when(bi, F.col("fg")).otherwise(zero), "c2").alias("c2"),
        checked_total(F.when(bi, F.col("bg")).otherwise(zero), "b2").alias("b2"),
    )


def union_counts(*counts: DataFrame) -> DataFrame:
    """Bag union of count tables with columns (ngram, n, fg, bg)."""
    out = counts[0].select("ngram", "n", "fg", "bg")
    for c in counts[1:]:
        out = out.unionByName(c.select("ngram", "n", "fg", "bg"))
    return out
