"""A reproducible shuffle of a table into equal shards, computed from row numbers.

The rows are numbered in a fixed order, and a keyed permutation of the numbers says where each
row goes. Nothing needs to be stored to find a row again or to learn which row is in a slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.operators.ranking import ordered_with_position

ROUNDS = 4
MAX_WALK = 64


def permuted(number: Column, n: int, seed: int = 1) -> Column:
    """A keyed permutation of 0 to n - 1: a Feistel network with cycle walking.

    The number is split as ``left * b + right`` with a * b just above n. In turn each half is
    shifted by a hash of the other, which can be undone, so the map is one to one on a * b
    values. A value that falls outside the n numbers is mapped again until it falls inside;
    less than one in sqrt(n) does.
    """
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    b = max(1, -(-n // a))

    shift = lambda half, other, i, size: F.pmod(
        half + F.pmod(F.xxhash64(other, F.lit(seed), F.lit(i)), F.lit(size)), F.lit(size))

    def turn(i: int):
        if i % 2:
            return lambda s: F.struct(s["l"].alias("l"), shift(s["r"], s["l"], i, b).alias("r"))
        return lambda s: F.struct(shift(s["l"], s["r"], i, a).alias("l"), s["r"].alias("r"))

    def once(x: Column) -> Column:
        # the one-element arrays bind each intermediate value once, so expressions stay small
        state = F.array(F.struct(F.floor(x / b).cast("long").alias("l"), F.pmod(x, F.lit(b)).cast("long").alias("r")))
        for i in range(ROUNDS):
            state = F.transform(state, turn(i))
        return F.transform(state, lambda s: s["l"] * b + s["r"])[0]

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), once(number.cast("long")),
                         lambda x, _: F.when(x >= n, once(x)).otherwise(x))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle walking did not end")))


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Puts every document into a shard and a slot of it, in shuffled order.

    ``docs`` has ``doc_id, text``; other columns are ignored. Returns ``doc_id, size`` (bytes of
    the text in UTF-8 plus 1 for its end), ``text_crc32`` (null for a null text), ``shard`` and
    ``slot``. Shards differ by one row at most, and slots count from 0 without gaps. Rows are
    numbered by doc_id (null first), then size and checksum, so the same rows always go to the
    same places, whatever the partitions. The texts themselves are not moved.
    """
    narrow = docs.select(F.col("doc_id").cast("long"),
                         (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
                         F.crc32("text").alias("text_crc32"))
    numbered = ordered_with_position(narrow, [F.col(c).asc() for c in narrow.columns], "number")
    n = numbered.count()
    place = permuted(F.col("number") - 1, n, seed)
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))
