"""Phrase scores for many foreground choices in one pass over the counts.

Running the phrase finder once per foreground (eleven years, or twenty-one decades) would
scan and shuffle the raw rows that many times. Here one aggregate computes, per key, its
count over all years and an array with its count in each foreground; the word lookups run
once on those arrays, and only then is each phrase expanded into one row per foreground
(a fixed, parameter-sized fan-out) to be scored and ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from phraselab.functions.scoring import informativeness, phraseness, smoothed
from phraselab.functions.text import DEFAULT_STOPWORDS, class_of_key, first_word, second_word
from phraselab.operators.cleaning import drop_stopwords, valid_keyed_rows
from phraselab.operators.counting import checked_sum
from phraselab.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from phraselab.operators.ranking import top_k_per_group
from phraselab.session import materialize
from phraselab.sources.tables import read_count_rows


def _lit_array(values, typ: str) -> Column:
    return F.array(*[F.lit(v).cast(typ) for v in values])


def _at(arr: str) -> Column:
    """Element ``_i`` of a per-foreground count array; a missing word's array reads as 0."""
    return F.coalesce(F.get(F.col(arr), F.col("_i")), F.lit(0).cast("bigint"))


def split_counts(rows: DataFrame, labels: Sequence[int], label_of: Column,
                 stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """(ngram, n, total, fgs): total over all years and fgs[i] the count in foreground i."""
    keyed = drop_stopwords(valid_keyed_rows(rows), stopwords).withColumn("_label", label_of)
    cnt = F.col("match_count")
    fgs = [checked_sum(F.when(F.col("_label") == F.lit(lab), cnt).otherwise(F.lit(0)),
                       "foreground counts") for lab in labels]
    return (keyed.groupBy("key")
            .agg(checked_sum(cnt, "counts").alias("total"), F.array(*fgs).alias("fgs"))
            .select(F.col("key").alias("ngram"), class_of_key("key").cast("int").alias("n"),
                    "total", "fgs"))


def _split_metrics(k: int) -> list[Column]:
    uni, bi = F.col("n") == 1, F.col("n") == 2
    out = [F.count_if(uni).alias("v1"), F.count_if(bi).alias("v2"),
           F.try_sum(F.when(bi, F.col("total"))).alias("t2")]
    for i in range(k):
        out.append(F.try_sum(F.when(uni, F.col("fgs")[i])).alias(f"c1_{i}"))
        out.append(F.try_sum(F.when(bi, F.col("fgs")[i])).alias(f"c2_{i}"))
    return out


def _split_totals(m: dict, k: int) -> dict:
    def value(name: str, rows: int) -> int:
        if m[name] is None and rows > 0:
            raise ArithmeticError(f"64-bit overflow while summing the total {name}")
        return int(m[name] or 0)
    v1, v2 = int(m["v1"]), int(m["v2"])
    return {"v1": v1, "v2": v2, "t2": value("t2", v2),
            "c1": [value(f"c1_{i}", v1) for i in range(k)],
            "c2": [value(f"c2_{i}", v2) for i in range(k)]}


def materialize_split_counts(counts: DataFrame, k: int) -> tuple[DataFrame, dict]:
    """Writes the per-foreground count table once (partitioned by class) and observes its
    totals during that write."""
    observation = Observation("split_totals")
    written = materialize(counts.observe(observation, *_split_metrics(k)), "split-counts",
                          ["n"], "ngram string, total bigint, fgs array<bigint>, n int")
    return written, _split_totals(observation.get, k)


def split_scores(rows: DataFrame, labels: Sequence[int], label_of: Column,
                 stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(label, phrase, score, phraseness, informativeness): every phrase scored for every
    foreground ``label``, the background being all rows outside that foreground."""
    labels = list(labels)
    k = len(labels)
    counts, t = materialize_split_counts(split_counts(rows, labels, label_of, stopwords), k)
    if t["v2"] > 0 and t["v1"] == 0 and min(t["c1"], default=0) == 0:
        raise ValueError("no word counts survived, so the foreground word model is empty")
    phrases = (counts.where(F.col("n") == 2)
               .select(F.col("ngram").alias("phrase"), F.col("total").alias("xy_total"),
                       F.col("fgs").alias("xy_fgs"),
                       first_word("ngram").alias("_x"), second_word("ngram").alias("_y")))
    words = counts.where(F.col("n") == 1)
    with_x = lookup_join(phrases, "_x", words.select(F.col("ngram").alias("_xw"),
                                                     F.col("fgs").alias("x_fgs")),
                         "_xw", right_rows=t["v1"], left_rows=t["v2"], broadcast_rows=broadcast_rows)
    feats = lookup_join(with_x, "_y", words.select(F.col("ngram").alias("_yw"),
                                                   F.col("fgs").alias("y_fgs")),
                        "_yw", right_rows=t["v1"], left_rows=t["v2"], broadcast_rows=broadcast_rows)
    per = feats.select(
        "phrase", "xy_total", "xy_fgs", "x_fgs", "y_fgs",
        F.posexplode(_lit_array(labels, "int")).alias("_i", "label"))
    c1 = F.get(_lit_array(t["c1"], "bigint"), F.col("_i"))
    c2 = F.get(_lit_array(t["c2"], "bigint"), F.col("_i"))
    b2 = F.lit(t["t2"]) - c2
    xy_fg = _at("xy_fgs")
    p_fg_xy = smoothed(xy_fg, c2, F.lit(t["v2"]), "the foreground phrase model")
    p_fg_x = smoothed(_at("x_fgs"), c1, F.lit(t["v1"]), "the foreground word model")
    p_fg_y = smoothed(_at("y_fgs"), c1, F.lit(t["v1"]), "the foreground word model")
    p_bg_xy = smoothed(F.col("xy_total") - xy_fg, b2, F.lit(t["v2"]), "the background phrase model")
    scored = per.select("label", "phrase", p_fg_xy.alias("p"), p_fg_x.alias("px"),
                        p_fg_y.alias("py"), p_bg_xy.alias("pb"))
    return scored.select(
        "label", "phrase",
        (phraseness("p", "px", "py") + informativeness("p", "pb")).alias("score"),
        phraseness("p", "px", "py").alias("phraseness"),
        informativeness("p", "pb").alias("informativeness"))


def top_per_split(scores: DataFrame, label_name: str, k: int) -> DataFrame:
    """The ``k`` best phrases of each foreground, with their rank."""
    ranked = top_k_per_group(scores, ["label"], [F.col("score").desc(), F.col("phrase").asc()], k)
    return ranked.select(F.col("label").alias(label_name), "rank", "phrase", "score")


FOREGROUND_YEARS = tuple(range(1900, 2001, 10))
DECADES = tuple(range(1800, 2001, 10))


def top_phrases_per_year(spark: SparkSession, data_dir: str,
                         years: Sequence[int] = FOREGROUND_YEARS, k: int = 10) -> DataFrame:
    """For each foreground year, its ``k`` best phrases against all other years."""
    rows = read_count_rows(spark, data_dir)
    label = F.when(F.col("year").isin(list(years)), F.col("year"))
    return top_per_split(split_scores(rows, years, label), "fg_year", k)


def top_phrases_per_decade(spark: SparkSession, data_dir: str,
                           decades: Sequence[int] = DECADES, k: int = 10) -> DataFrame:
    """For each decade, its ``k`` best phrases against all other years."""
    rows = read_count_rows(spark, data_dir)
    year = F.col("year").cast("bigint")  # the smallest year has no decade start within an int
    start = year - F.pmod(year, F.lit(10))
    label = F.when(start.isin(list(decades)), start.cast("int"))
    return top_per_split(split_scores(rows, decades, label), "decade", k)
