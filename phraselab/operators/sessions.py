"""Working sessions of scanners, and where two of them overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from phraselab.functions.text import key_from_tokens, tokens
from phraselab.session import materialize

GAP_SECONDS = 15 * 60
BIN_SECONDS = 60 * 60


def _bins(start: str, end: str):
    """The hours that a time span touches."""
    hour = lambda c: F.floor(F.unix_micros(c) / (BIN_SECONDS * 1_000_000))
    return F.sequence(hour(start), hour(end))


def overlapping_sessions(deltas: DataFrame) -> DataFrame:
    """(producer_a, producer_b, overlap_start, overlap_end, same_counts) of sessions of two scanners that overlap.

    A session is a run of one scanner's messages with at most 15 minutes between neighbours. Sessions that
    touch the same hour are compared, and a pair counts in the hour in which its overlap begins. ``same_counts``
    is the number of distinct (key, year, delta) that both sent during the overlap.
    """
    once = materialize(deltas.dropDuplicates(["delta_id"]).select("producer", "event_time", "ngram", "year", "delta"), "deltas")
    # No gap within a quarter of an hour begins a session, so its first and last times stand for all of them.
    gap = GAP_SECONDS * 1_000_000
    quarters = (once.groupBy("producer", F.floor(F.unix_micros("event_time") / gap).alias("quarter"))
                .agg(F.min("event_time").alias("start"), F.max("event_time").alias("end")))
    in_order = Window.partitionBy("producer").orderBy("quarter")
    begins = F.coalesce(F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order)) > gap, F.lit(True))
    sessions = materialize(
        quarters.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
        .groupBy("producer", "session").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("session"), "sessions")
    # Hours multiply the rows of long sessions, which Spark's estimate leaves out: never broadcast them.
    binned = sessions.withColumn("bin", F.explode(_bins("start", "end")))
    other = binned.select("bin", *(F.col(c).alias(f"{c}_b") for c in ("producer", "start", "end")))
    start, end = F.greatest("start", "start_b"), F.least("end", "end_b")
    pairs = materialize(
        binned.join(other.hint("merge"), "bin").where((F.col("producer") < F.col("producer_b")) & (start <= end))
        .where(F.col("bin") == F.floor(F.unix_micros(start) / (BIN_SECONDS * 1_000_000)))
        .select(F.monotonically_increasing_id().alias("pair"), F.col("producer").alias("producer_a"), F.col("producer_b"),
                start.alias("overlap_start"), end.alias("overlap_end")), "session-pairs")

    toks = tokens("ngram")
    messages = (once.where(F.col("year").isNotNull() & (F.size(toks) > 0))
                .select("producer", "event_time", key_from_tokens(toks).alias("key"), "year", "delta"))
    # Only counts that several scanners sent can match. Each gets a number, as a message meets many pairs.
    count = ["key", "year", "delta"]
    shared = materialize(messages.groupBy(*count).agg(F.min("producer").alias("first"), F.max("producer").alias("last"))
                         .where("first < last").select(*count, F.monotonically_increasing_id().alias("count")), "shared-counts")
    numbered = messages.join(shared, count).select(
        "producer", "event_time", "count", F.floor(F.unix_micros("event_time") / (BIN_SECONDS * 1_000_000)).alias("bin"))
    sides = F.array(F.struct(F.col("producer_a").alias("producer"), F.lit(1).alias("side")),
                    F.struct(F.col("producer_b").alias("producer"), F.lit(2).alias("side")))
    spans = (pairs.select("pair", "overlap_start", "overlap_end", F.inline(sides))
             .withColumn("bin", F.explode(_bins("overlap_start", "overlap_end"))))
    sent = (numbered.join(spans.hint("merge"), ["producer", "bin"])
            .where(F.col("event_time").between(F.col("overlap_start"), F.col("overlap_end")))
            .groupBy("pair", "count").agg(F.bit_or("side").alias("sides")).where("sides = 3")
            .groupBy("pair").agg(F.count(F.lit(1)).alias("same_counts")))
    return pairs.join(sent, "pair", "left").select("producer_a", "producer_b", "overlap_start", "overlap_end",
                                                   F.coalesce("same_counts", F.lit(0)).cast("bigint").alias("same_counts"))
