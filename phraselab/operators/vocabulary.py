"""The vocabulary over time, and words that are spelt almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS
from phraselab.operators.cleaning import drop_stopwords, valid_keyed_rows
from phraselab.session import materialize

FIRST_DECADE, LAST_DECADE = 1800, 2000
# Words up to here are compared by their deletions, whose number grows with the square of the length.
SHORT = 30


def word_rows(rows: DataFrame, lower: bool = False) -> DataFrame:
    """The valid rows of single words that are no stop words."""
    return drop_stopwords(valid_keyed_rows(rows, lower=lower), DEFAULT_STOPWORDS).where(F.col("n") == 1)


def turnover(rows: DataFrame) -> DataFrame:
    """(earlier, later, shared, lost, gained): words in both, only the first, only the second of two decades.

    Each word becomes a set of decades, one bit each, in a single aggregate. Words with the same set are
    counted together, so all pairs of decades are answered from few rows.
    """
    decades = list(range(FIRST_DECADE, LAST_DECADE + 1, 10))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.floor((F.col("year") - FIRST_DECADE) / 10).cast("int"))
    sets = (word_rows(rows).where(F.col("year").between(FIRST_DECADE, LAST_DECADE + 9) & (F.col("match_count") > 0))
            .groupBy("key").agg(F.bit_or(bit).alias("decades"))
            .groupBy("decades").agg(F.count(F.lit(1)).alias("words")))
    spark = rows.sparkSession
    pairs = spark.createDataFrame([(a, b, 1 << i, 1 << j) for i, a in enumerate(decades) for j, b in enumerate(decades) if i < j],
                                  "earlier int, later int, a bigint, b bigint")
    # a row without words keeps all pairs of decades when there are no words at all
    none = spark.createDataFrame([(0, 0)], "decades bigint, words bigint")
    had = lambda side: F.col("decades").bitwiseAND(F.col(side)) != 0
    count = lambda test, name: F.sum(F.when(test, F.col("words")).otherwise(0)).cast("bigint").alias(name)
    return (sets.unionByName(none).crossJoin(F.broadcast(pairs)).groupBy("earlier", "later")  # 210 pairs
            .agg(count(had("a") & had("b"), "shared"), count(had("a") & ~had("b"), "lost"), count(~had("a") & had("b"), "gained")))


def _without(word: Column, at: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))


def _places(word: Column) -> Column:
    return F.sequence(F.lit(1), F.length(word))


def _marks() -> Column:
    """Hashes that two words within the allowed distance share at least one of.

    Short words: the word itself and what one or two deletions leave of it. Long words: of three equal
    parts, two changes leave one whole, moved by two places at most.
    """
    word, size = F.col("word"), F.length("word")
    once = F.transform(_places(word), lambda i: _without(word, i))
    twice = F.when(size >= 8, F.flatten(F.transform(once, lambda w: F.transform(_places(w), lambda i: _without(w, i))))).otherwise(F.array())
    deletions = F.concat(F.array(word), once, twice)
    part = lambda length, i, shift: F.concat_ws(" ", length, i, F.substring(
        word, (length * i / 3).cast("int") + 1 + shift, ((length * (i + 1) / 3).cast("int") - (length * i / 3).cast("int"))))
    shifts = lambda length, i: F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda shift: part(length, i, shift))
    parts = F.flatten(F.transform(F.sequence(size - 2, size + 2), lambda length: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(2)), lambda i: shifts(length, i)))))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.transform(F.concat(F.when(size <= SHORT, deletions).otherwise(none),
                                                 F.when(size > SHORT - 2, parts).otherwise(none)), lambda m: F.xxhash64(m)))


def spelling_variants(rows: DataFrame) -> DataFrame:
    """(word, variant, distance, word_total, variant_total): words that few edits turn into a more frequent one.

    Words are lower-cased. Two are variants at edit distance 1 if the shorter has at least 4 characters, at 2
    if it has at least 8. ``word`` has the larger total, at equal totals it is the first by code point.
    """
    totals = materialize(word_rows(rows, lower=True).groupBy(F.col("key").alias("word"))
                         .agg(F.sum("match_count").alias("total")), "word-totals")
    marked = totals.where(F.length("word") >= 4).select("word", F.explode(_marks()).alias("mark"))
    # a word has up to hundreds of marks, which the size that Spark estimates leaves out: never broadcast them
    pairs = (marked.join(marked.withColumnRenamed("word", "other").hint("merge"), "mark")
             .where(F.col("word") < F.col("other")).select("word", "other").distinct())
    shorter = F.least(F.length("word"), F.length("other"))
    near = (pairs.withColumn("distance", F.levenshtein("word", "other", 2))
            .where((F.col("distance") == 1) | ((F.col("distance") == 2) & (shorter >= 8))))
    both = (near.join(totals, "word").join(totals.toDF("other", "other_total"), "other"))
    first = F.col("total") >= F.col("other_total")  # equal totals: "word" is the smaller one
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return both.select(pick("word", "other").alias("word"), pick("other", "word").alias("variant"), "distance",
                       pick("total", "other_total").alias("word_total"), pick("other_total", "total").alias("variant_total"))
