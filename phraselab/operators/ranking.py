"""Ranking without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition pulls every row into one task. The
helpers here rank the whole table with a range-partitioned sort instead:

1. range-partition and sort by the order, checkpoint (so both passes see the same rows);
2. number rows inside each partition from ``monotonically_increasing_id`` (its low 33 bits
   count rows within the partition, in order);
3. a tiny per-partition count gives each partition's offset, broadcast back (its size is
   bounded by the number of partitions).

Top-k lists per group use ``row_number`` with a ``rank <= k`` filter, which Spark plans
with a partial per-task group limit before the shuffle, so a huge group never meets one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from phraselab.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                          running: Sequence[str] = ()) -> DataFrame:
    """``df`` with its 1-based position in ``order`` (which must be a total order).

    For each column in ``running`` a ``running_<col>`` column holds its sum over all rows
    up to and including this one.
    """
    ranged = reliable_checkpoint(
        df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order))
    ids = (ranged.withColumn("_id", F.monotonically_increasing_id())
                 .withColumn("_pid", F.shiftright("_id", 33))
                 .withColumn("_idx", F.col("_id").bitwiseAND(F.lit(_LOW_BITS))))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.sum(c).alias(f"_s_{c}") for c in running])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in running])
    out = ids.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
    if running:
        within = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for c in running:
            out = out.withColumn(f"running_{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_id", "_pid", "_idx", "_off", *[f"_o_{c}" for c in running])


def rank_by(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """(key, name): position by ``col`` descending, then ``key`` ascending."""
    return ordered_with_position(df.select(key, col),
                                 [F.col(col).desc(), F.col(key).asc()], name).select(key, name)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
              .where(F.col(rank_name) <= k))
