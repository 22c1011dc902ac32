"""Sketch-based answers that avoid a full shuffle or sort of the key space.

* vocabulary sizes: HyperLogLog++ (``approx_count_distinct``), one partial sketch per task
* heavy hitters: a Misra-Gries summary per input partition, merged by key
* score quantiles: Greenwald-Khanna style ``percentile_approx``
* sampled scores: Bernoulli sample of the rows with inverse-probability weights
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.session import reliable_checkpoint

# Relative standard deviation of each distinct-count sketch (16K registers).
VOCAB_RSD = 0.01
# Keys are split by hash into this many disjoint strata, one sketch each. The strata's
# errors are independent, so the summed estimate has a relative standard deviation of
# about VOCAB_RSD / sqrt(VOCAB_STRATA) (0.125 %), far inside a 2 % bound.
VOCAB_STRATA = 64


def approx_vocabulary_sizes(keyed: DataFrame, rsd: float = VOCAB_RSD,
                            strata: int = VOCAB_STRATA) -> DataFrame:
    """(v1_est, v2_est) from rows carrying ``key`` and ``n``.

    One pass with no shuffle of keys: each task folds its rows into 2 x ``strata``
    HyperLogLog++ sketches, and only the sketches are merged.
    """
    stratum = F.pmod(F.xxhash64("key"), F.lit(strata))
    per = (keyed.groupBy("n", stratum.alias("_s"))
           .agg(F.approx_count_distinct("key", rsd).alias("_d")))
    return per.agg(
        F.coalesce(F.sum(F.when(F.col("n") == 1, F.col("_d"))), F.lit(0)).cast("double")
        .alias("v1_est"),
        F.coalesce(F.sum(F.when(F.col("n") == 2, F.col("_d"))), F.lit(0)).cast("double")
        .alias("v2_est"))


def _misra_gries(counters: int):
    """Per-partition summary of (key, cnt) batches holding at most ``counters`` keys.

    After each batch the counters are reduced by the (counters + 1)-th largest value, the
    merge rule of mergeable Misra-Gries summaries, so each kept estimate undercounts its
    key by at most N_partition / (counters + 1). The last row (key NULL) carries N_partition.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            if b.empty:
                continue
            total += int(b["cnt"].sum())
            merged = pd.concat([kept, b.groupby("key", sort=False)["cnt"].sum()])
            kept = merged.groupby(level=0, sort=False).sum()
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept - cut
                kept = kept[kept > 0]
        out = pd.DataFrame({"key": kept.index.astype(object), "est": kept.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "est": [total]})], ignore_index=True)
    return summarise


def approx_heavy_hitters(keyed: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """(ngram, est_total) for every key holding at least ``phi`` of all occurrences.

    Guarantees: every key with total >= phi*N is returned, none with total < (phi-eps)*N,
    and each estimate is within eps*N below the true total. Each task keeps at most
    ceil(1/eps) counters, and only those cross the shuffle.
    """
    counters = int(-(-1 // eps))
    summaries = (keyed.select("key", F.col("match_count").alias("cnt"))
                 .mapInPandas(_misra_gries(counters), "key string, est long"))
    summaries = reliable_checkpoint(summaries)
    total = summaries.where(F.col("key").isNull()).agg(F.sum("est").alias("n"))
    merged = (summaries.where(F.col("key").isNotNull())
              .groupBy("key").agg(F.sum("est").alias("est_total")))
    threshold = (F.lit(phi - eps) * total.select("n").scalar())
    return (merged.where(F.col("est_total") >= threshold)
            .select(F.col("key").alias("ngram"), F.col("est_total").cast("bigint")))


def approx_quantiles(scores: DataFrame, qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     accuracy: int = 20_000, col: str = "score") -> DataFrame:
    """(q, score) with rank error at most len/accuracy, from mergeable per-task sketches."""
    qs = list(qs)
    arr = scores.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return (arr.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                              F.col("v").alias("score"))).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.score").alias(col)))


def sample_rows(rows: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample of count rows, each kept count scaled by 1/fraction (rounded)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1:
        return rows
    return (rows.sample(withReplacement=False, fraction=fraction, seed=seed)
            .withColumn("match_count",
                        F.round(F.col("match_count") / F.lit(fraction)).cast("bigint")))
