"""Incremental maintenance of the count table, and what late rows change in the scores.

The count table is an :class:`~phraselab.sources.versioned.AdditiveTable`: each batch's
counts are added key by key into a new version, and the batch log makes a replayed batch
a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.functions.text import class_of_key
from phraselab.operators.cleaning import drop_stopwords, foreground_year, valid_keyed_rows
from phraselab.operators.counting import checked_sum, ngram_counts
from phraselab.plans.find import counted, scores_of
from phraselab.session import new_run_dir, reliable_checkpoint
from phraselab.sources.versioned import AdditiveTable
from phraselab.sources.tables import read_count_rows

# Rows loaded from this instant on are the late batch.
LATE_CUTOFF = datetime(2026, 2, 15, tzinfo=timezone.utc)
COUNT_SCHEMA = "ngram string, n int, fg bigint, bg bigint"


def count_table(spark: SparkSession, path: str) -> AdditiveTable:
    """The count table (ngram, n, fg, bg) as an idempotent, versioned additive table."""
    return AdditiveTable(spark, path, ["ngram"], ["fg", "bg"], COUNT_SCHEMA)


def _with_class(df: DataFrame) -> DataFrame:
    return df.select("ngram", class_of_key("ngram").cast("int").alias("n"), "fg", "bg")


def merge_counts(table: AdditiveTable, counts: DataFrame, batch_id: str) -> bool:
    """Adds a batch of counts to the count table; False when the batch was merged before."""
    return table.merge(counts, batch_id, derive=_with_class)


def batch_counts(rows: DataFrame) -> DataFrame:
    """Counts of one batch of raw rows, cleaned and filtered like the phrase finder's."""
    return ngram_counts(rows)


def merge_late_counts(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                      cutoff: datetime = LATE_CUTOFF) -> DataFrame:
    """Builds the count table from rows loaded before ``cutoff``, then upserts the rows
    loaded at or after it. Merging a batch again is skipped by the batch log."""
    table = count_table(spark, table_dir or new_run_dir(spark, "count-table"))
    rows = read_count_rows(spark, data_dir)
    early = F.col("loaded_at") < F.lit(cutoff)
    merge_counts(table, batch_counts(rows.where(early)), "loaded-before-cutoff")
    merge_counts(table, batch_counts(rows.where(~early)), "loaded-from-cutoff")
    return table.current()


def late_row_score_changes(spark: SparkSession, data_dir: str,
                           cutoff: datetime = LATE_CUTOFF) -> DataFrame:
    """(phrase, score_before, score_after, change): scores from rows loaded before ``cutoff``
    against scores from all rows, from a single scan and aggregate of the rows."""
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, data_dir)))
    early = F.col("loaded_at") < F.lit(cutoff)
    fg = foreground_year()
    cnt = F.col("match_count")
    zero = F.lit(0)
    both = (keyed.groupBy("key")
            .agg(checked_sum(F.when(fg, cnt).otherwise(zero), "fg").alias("fg"),
                 checked_sum(F.when(fg, zero).otherwise(cnt), "bg").alias("bg"),
                 checked_sum(F.when(fg & early, cnt).otherwise(zero), "fg").alias("fg_early"),
                 checked_sum(F.when(~fg & early, cnt).otherwise(zero), "bg").alias("bg_early"),
                 F.max(early).alias("has_early"))
            .withColumn("n", class_of_key("key").cast("int")))
    both = reliable_checkpoint(both)
    after = both.select(F.col("key").alias("ngram"), "n", "fg", "bg")
    before = both.where("has_early").select(F.col("key").alias("ngram"), "n",
                                            F.col("fg_early").alias("fg"),
                                            F.col("bg_early").alias("bg"))
    s_before = scores_of(counted(before)).select("phrase", F.col("score").alias("score_before"))
    s_after = scores_of(counted(after)).select("phrase", F.col("score").alias("score_after"))
    return (s_before.join(s_after, "phrase", "full")
            .select("phrase", "score_before", "score_after",
                    (F.col("score_after") - F.col("score_before")).alias("change")))
