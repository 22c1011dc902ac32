"""Phrase features, smoothed probabilities and the phraseness / informativeness scores.

Scoring needs six counts per phrase (its own foreground and background counts and those of
its two words) and six corpus totals. The word counts come from two lookups of the word
table; the totals are one row, applied either as literals or as scalar subqueries, so no
join multiplies the phrase table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.functions.scoring import informativeness, phraseness, smoothed
from phraselab.functions.text import first_word, second_word
from phraselab.operators.counting import TOTAL_NAMES, bigram_counts, unigram_counts
from phraselab.operators.joins import DEFAULT_BROADCAST_ROWS, hot_keys, lookup_join

FEATURE_COLUMNS = ("phrase", "xy_fg", "xy_bg", "x_fg", "x_bg", "y_fg", "y_bg")
SCORE_COLUMNS = ("phrase", "score", "phraseness", "informativeness")


def explode_phrase_words(counts: DataFrame) -> DataFrame:
    """Two rows per phrase: role 'x' with its first word and role 'y' with its second."""
    phrases = bigram_counts(counts).select(F.col("ngram").alias("phrase"))
    return (phrases
            .select("phrase", F.explode(F.array(
                F.struct(F.lit("x").alias("role"), first_word("phrase").alias("word")),
                F.struct(F.lit("y").alias("role"), second_word("phrase").alias("word"))))
                .alias("w"))
            .select("phrase", "w.role", "w.word"))


def phrase_word_counts(counts: DataFrame, v1: int, v2: int,
                       broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(phrase, role, word, fg, bg): each phrase word's counts, 0 and 0 when it has none."""
    words = explode_phrase_words(counts)
    uni = unigram_counts(counts).select(F.col("ngram").alias("_w"), F.col("fg").alias("_fg"),
                                        F.col("bg").alias("_bg"))
    joined = lookup_join(words, "word", uni, "_w", right_rows=v1, left_rows=2 * v2,
                         broadcast_rows=broadcast_rows)
    return joined.select("phrase", "role", "word",
                         F.coalesce("_fg", F.lit(0).cast("bigint")).alias("fg"),
                         F.coalesce("_bg", F.lit(0).cast("bigint")).alias("bg"))


def pivot_word_counts(word_counts: DataFrame) -> DataFrame:
    """Folds each phrase's x and y rows into (phrase, x_fg, x_bg, y_fg, y_bg).

    A grouped aggregate with conditional maxima: the same result as a pivot on role with
    the two values known up front, and it combines partially before the shuffle.
    """
    zero = F.lit(0).cast("bigint")
    is_x = F.col("role") == "x"
    is_y = F.col("role") == "y"
    return (word_counts.groupBy("phrase")
            .agg(F.coalesce(F.max(F.when(is_x, F.col("fg"))), zero).alias("x_fg"),
                 F.coalesce(F.max(F.when(is_x, F.col("bg"))), zero).alias("x_bg"),
                 F.coalesce(F.max(F.when(is_y, F.col("fg"))), zero).alias("y_fg"),
                 F.coalesce(F.max(F.when(is_y, F.col("bg"))), zero).alias("y_bg")))


def phrase_features(counts: DataFrame, v1: int, v2: int,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(phrase, xy_fg, xy_bg, x_fg, x_bg, y_fg, y_bg), one row per phrase.

    Two lookups of the word table, on the first and on the second word. ``v1`` and ``v2``
    are the exact sizes of the two sides and pick the join strategy.
    """
    phrases = (bigram_counts(counts)
               .select(F.col("ngram").alias("phrase"), F.col("fg").alias("xy_fg"),
                       F.col("bg").alias("xy_bg")))
    uni = unigram_counts(counts)
    hot = None
    if v1 > broadcast_rows:
        both = phrases.select(F.explode(F.array(first_word("phrase"), second_word("phrase"))).alias("_word"))
        hot = hot_keys(both, "_word", 2 * v2)
    zero = F.lit(0).cast("bigint")
    with_x = lookup_join(
        phrases, first_word("phrase"),
        uni.select(F.col("ngram").alias("_xw"), F.col("fg").alias("x_fg"), F.col("bg").alias("x_bg")),
        "_xw", right_rows=v1, left_rows=v2, broadcast_rows=broadcast_rows, hot=hot)
    with_y = lookup_join(
        with_x, second_word("phrase"),
        uni.select(F.col("ngram").alias("_yw"), F.col("fg").alias("y_fg"), F.col("bg").alias("y_bg")),
        "_yw", right_rows=v1, left_rows=v2, broadcast_rows=broadcast_rows, hot=hot)
    return with_y.select("phrase", "xy_fg", "xy_bg",
                         F.coalesce("x_fg", zero).alias("x_fg"),
                         F.coalesce("x_bg", zero).alias("x_bg"),
                         F.coalesce("y_fg", zero).alias("y_fg"),
                         F.coalesce("y_bg", zero).alias("y_bg"))


def total_columns(totals) -> dict[str, Column]:
    """The six totals as columns: literals from a dict, or scalar subqueries of a one-row
    DataFrame (evaluated once and shared by every row)."""
    if isinstance(totals, DataFrame):
        return {name: totals.select(name).scalar() for name in TOTAL_NAMES}
    return {name: F.lit(int(totals[name])).cast("bigint") for name in TOTAL_NAMES}


def with_totals(features: DataFrame, totals) -> DataFrame:
    """Puts the six corpus totals on every feature row."""
    cols = total_columns(totals)
    return features.select("*", *[cols[n].alias(n) for n in TOTAL_NAMES])


def probability_columns(t: dict[str, Column]) -> dict[str, Column]:
    """The four smoothed probabilities as columns over the six counts and the totals."""
    return {
        "p_fg_xy": smoothed(F.col("xy_fg"), t["c2"], t["v2"], "the foreground phrase model"),
        "p_fg_x": smoothed(F.col("x_fg"), t["c1"], t["v1"], "the foreground word model"),
        "p_fg_y": smoothed(F.col("y_fg"), t["c1"], t["v1"], "the foreground word model"),
        "p_bg_xy": smoothed(F.col("xy_bg"), t["b2"], t["v2"], "the background phrase model"),
    }


def smoothed_probabilities(features: DataFrame, totals) -> DataFrame:
    """(phrase, p_fg_xy, p_fg_x, p_fg_y, p_bg_xy): the four add-one smoothed probabilities."""
    p = probability_columns(total_columns(totals))
    return features.select("phrase", *[c.alias(n) for n, c in p.items()])


def score_features(features: DataFrame, totals, keep: tuple[str, ...] = ()) -> DataFrame:
    """(phrase, score, phraseness, informativeness) from the six counts and the totals.

    ``keep`` names feature columns to carry along after the phrase.
    """
    p = probability_columns(total_columns(totals))
    probs = features.select("phrase", *keep, *[c.alias(n) for n, c in p.items()])
    return (probs
            .select("phrase", *keep,
                    phraseness("p_fg_xy", "p_fg_x", "p_fg_y").alias("phraseness"),
                    informativeness("p_fg_xy", "p_bg_xy").alias("informativeness"))
            .select("phrase", *keep, (F.col("phraseness") + F.col("informativeness")).alias("score"),
                    "phraseness", "informativeness"))
