"""Joins of a large table to a lookup table that is unique on its key.

Phrases are looked up by their words, and word frequencies are heavy-tailed: a few words
start or end a large share of all phrases. A plain shuffle join would send every phrase of
such a word to one task. :func:`lookup_join` therefore

* broadcasts the lookup side when its row count is known to be under a limit, and
* otherwise looks hot keys up in their few rows, which are broadcast, and all others in a
  shuffle join, through which rows with a hot key pass evenly spread. Each side is read once.

The shuffle takes a task per :data:`TASK_ROWS` rows at least, so that a task's share, which it sorts in
memory, does not grow with the table. Keys are derived after it and do not travel with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Lookup tables up to this many rows are broadcast (a word row is a short string and two
# longs, so this is on the order of 100 MB of broadcast data).
DEFAULT_BROADCAST_ROWS = 2_000_000
# A key is hot when the large side holds more rows for it than this share of one task's
# fair load; the number of hot keys is then bounded by that many times the task count.
MIN_HOT_ROWS = 100_000
TASK_ROWS = 1_000_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(df: DataFrame, key: str, left_rows: int, min_rows: int | None = None) -> list:
    """Keys holding more than ``max(min_rows, left_rows / partitions)`` rows of ``df``.

    At most ``partitions`` keys can pass that threshold, so the list is bounded by the
    task count no matter how large the table grows. The count is a partial aggregate.
    """
    parts = _shuffle_partitions(df)
    threshold = max(MIN_HOT_ROWS if min_rows is None else min_rows, left_rows // max(parts, 1))
    rows = (df.groupBy(key).count().where(F.col("count") > threshold)
              .select(key).collect())
    return [r[0] for r in rows]


def lookup_join(left: DataFrame, left_key: str | Column, right: DataFrame, right_key: str,
                right_rows: int, left_rows: int,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                hot: list | None = None) -> DataFrame:
    """Left outer join of ``left`` to ``right``, which holds each key at most once.

    ``left_key`` is a column of ``left`` or an expression over its columns. Keys are canonical n-grams:
    strings without a leading space.

    ``right_rows`` and ``left_rows`` are known row counts (for the phrase finder they are
    vocabulary sizes from the corpus totals), so the broadcast decision rests on an exact
    size, not an estimate.
    """
    key = F.col(left_key) if isinstance(left_key, str) else left_key
    if right_rows <= broadcast_rows:
        return left.join(F.broadcast(right), key == F.col(right_key), "left")
    if hot is None:
        hot = hot_keys(left.select(key.alias("_key")), "_key", left_rows)
    tasks = max(_shuffle_partitions(left), -(-left_rows // TASK_ROWS))
    if not hot:
        return (left.repartition(tasks, key).withColumn("_key", key)
                .join(right, F.col("_key") == F.col(right_key), "left").drop("_key"))
    values = [c for c in right.columns if c != right_key]
    few = right.where(F.col(right_key).isin(hot)).collect()
    hot_rows = right.sparkSession.createDataFrame(few, right.schema).select(
        F.col(right_key).alias("_hot"), *(F.col(c).alias(f"_hot_{c}") for c in values))
    # no key starts with a space, so these match nothing and spread evenly
    spread = F.concat(F.lit(" "), F.xxhash64(*left.columns).cast("string"))
    cold = F.when(key.isNotNull() & ~key.isin(hot), key).otherwise(spread)
    return (left.repartition(tasks, cold).withColumn("_cold", cold)
            .join(F.broadcast(hot_rows), key == F.col("_hot"), "left")
            .join(right, F.col("_cold") == F.col(right_key), "left")
            .select(*left.columns, F.coalesce(right_key, "_hot").alias(right_key),
                    *(F.coalesce(c, f"_hot_{c}").alias(c) for c in values)))
