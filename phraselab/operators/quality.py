"""Data-quality audits of the raw count rows and of the key normalisation.

All audits are grouped aggregates (combined per task before the shuffle), so a hot key,
file or group of repeated rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS, fold_case, stopword_array
from phraselab.operators.cleaning import invalid_reason, valid_keyed_rows, with_tokens
from phraselab.session import reliable_checkpoint
from phraselab.sources.tables import ROW_COLUMNS

# A row loaded more than this long after the first row of its file counts as late.
LATE_AFTER = "INTERVAL 24 HOURS"
# Up to this many files, the per-file first-load times are broadcast to the row scan.
MAX_BROADCAST_FILES = 1_000_000


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct row (all six columns equal, NULLs equal) with its ``copies``."""
    return rows.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(tagged_rows: DataFrame) -> DataFrame:
    """Per (source_table, source_file): rows, invalid rows by first reason, repeats, late.

    One scan: rows are first folded into distinct rows with their copy counts (a row's
    validity and lateness depend only on its own columns, so every copy shares them).
    The first load time per file comes from those distinct rows and is broadcast back (one
    row per file, checked against :data:`MAX_BROADCAST_FILES`).
    """
    keys = ["source_table", "source_file"]
    distinct_rows = reliable_checkpoint(
        tagged_rows.groupBy("source_table", *ROW_COLUMNS).agg(F.count(F.lit(1)).alias("_c")))
    first_load = reliable_checkpoint(
        distinct_rows.groupBy(*keys).agg(F.min("loaded_at").alias("_first")))
    if first_load.count() <= MAX_BROADCAST_FILES:
        first_load = F.broadcast(first_load)
    judged = (with_tokens(distinct_rows).withColumn("reason", invalid_reason())
              .join(first_load, keys))
    c = F.col("_c")
    is_late = F.col("loaded_at") > F.col("_first") + F.expr(LATE_AFTER)
    return (judged.groupBy(*keys)
            .agg(F.sum(c).alias("rows"),
                 *[F.sum(F.when(F.col("reason") == r, c).otherwise(0)).alias(r)
                   for r in ("null_ngram", "empty_ngram", "null_year", "null_count",
                             "negative_count")],
                 F.sum(c - 1).alias("repeats"),
                 F.sum(F.when(is_late, c).otherwise(0)).alias("late"))
            .select(*keys, *[F.col(x).cast("bigint").alias(x) for x in (
                "rows", "null_ngram", "empty_ngram", "null_year", "null_count",
                "negative_count", "repeats", "late")]))


def key_collisions(rows: DataFrame) -> DataFrame:
    """Keys reached from two or more distinct raw spellings, with the spellings sorted.

    The spellings of one key differ only in whitespace, so the list per key stays small.
    """
    per_spelling = (valid_keyed_rows(rows).groupBy("key", "ngram")
                    .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_spelling.groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_list("ngram")).alias("variants"),
                 F.sum("_rows").alias("rows"))
            .where(F.col("n_variants") >= 2)
            .select(F.col("key").alias("ngram"), "n_variants", "variants", "rows"))


def case_variants(counts: DataFrame) -> DataFrame:
    """Groups of keys equal after Unicode lower-casing, with their summed counts."""
    return (counts.withColumn("folded", fold_case("ngram"))
            .groupBy("folded")
            .agg(F.count(F.lit(1)).alias("_k"), F.sort_array(F.collect_list("ngram")).alias("variants"),
                 F.sum("fg").alias("fg"), F.sum("bg").alias("bg"))
            .where(F.col("_k") >= 2)
            .select("folded", "variants", "fg", "bg"))


def stopword_impact(rows: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Per stop word: valid rows, distinct keys and occurrences it removes (zeros included)."""
    words = list(dict.fromkeys(stopwords))
    hits = (valid_keyed_rows(rows)
            .select("key", "match_count",
                    F.explode(F.array_intersect(F.array_distinct("tokens"), stopword_array(words)))
                    .alias("stopword")))
    per_word = hits.groupBy("stopword").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("key").alias("keys"),
        F.sum("match_count").alias("cnt"))
    spark = rows.sparkSession
    all_words = spark.createDataFrame([(w,) for w in words], "stopword string")
    return (all_words.join(per_word, "stopword", "left")
            .select("stopword",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
                    F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


def file_spread(keyed: DataFrame) -> DataFrame:
    """(phrase, files, total, top_file_share): how many source files carry each key and
    what share of its occurrences its largest file holds (NULL when the total is 0).

    Two grouped aggregates: per (key, file), then per key; both combine per task first.
    """
    per_file = keyed.groupBy("key", "source_file").agg(F.sum("match_count").alias("_c"))
    return (per_file.groupBy(F.col("key").alias("phrase"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("_c").alias("total"),
                 F.max("_c").alias("_top"))
            .select("phrase", "files", "total",
                    F.when(F.col("total") != 0, F.col("_top") / F.col("total"))
                    .alias("top_file_share")))
