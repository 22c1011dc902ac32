"""Sketch-based jobs against exact answers computed by brute force."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from phraselab.operators import approximate
from phraselab.operators.cleaning import drop_stopwords, valid_keyed_rows
from phraselab.plans import analysis
from phraselab.plans.find import find_phrases
from phraselab.sources.tables import read_count_rows


def test_vocabulary_estimate_within_two_percent(spark, small_dir):
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, small_dir)))
    exact = keyed.groupBy("n").agg(F.count_distinct("key").alias("d"))
    exact = {r.n: r.d for r in exact.collect()}
    est = approximate.approx_vocabulary_sizes(keyed).first()
    assert est.v1_est == pytest.approx(exact[1], rel=0.02)
    assert est.v2_est == pytest.approx(exact[2], rel=0.02)


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavy_hitters_guarantee(spark, small_dir, partitions):
    keyed = valid_keyed_rows(read_count_rows(spark, small_dir)).repartition(partitions)
    phi, eps = 0.001, 0.0001
    exact = keyed.groupBy("key").agg(F.sum("match_count").alias("t")).toPandas()
    n = exact.t.sum()
    got = approximate.approx_heavy_hitters(keyed, phi, eps).toPandas()
    got = got.merge(exact, left_on="ngram", right_on="key", how="left")
    must = set(exact.key[exact.t >= phi * n])
    assert must <= set(got.ngram)
    assert (got.t >= (phi - eps) * n).all()
    assert ((got.t - got.est_total).abs() <= eps * n).all()


def test_heavy_hitters_with_few_counters(spark):
    # made-up skewed counts: one key holds a third of all occurrences
    rows = [("hot", 1000)] + [(f"k{i}", 1) for i in range(2000)] + [("warm", 300)]
    df = spark.createDataFrame(rows, "key string, match_count bigint").repartition(4)
    got = {r.ngram: r.est_total for r in approximate.approx_heavy_hitters(df, 0.05, 0.01).collect()}
    n = 1000 + 2000 + 300
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 1000) <= 0.01 * n


def test_quantiles_rank_error(spark, small_dir):
    scores = find_phrases(read_count_rows(spark, small_dir))
    exact = scores.select("score").toPandas().score.sort_values().reset_index(drop=True)
    m = len(exact)
    for r in approximate.approx_quantiles(scores).collect():
        lo = (exact < r.score).sum()
        hi = (exact <= r.score).sum()
        target = r.q * m
        assert lo - 0.001 * m - 1 <= target <= hi + 0.001 * m + 1


def test_sampled_scores_with_whole_sample_are_exact(spark, tiny_dir):
    exact = find_phrases(read_count_rows(spark, tiny_dir)).toPandas()
    sampled = analysis.sampled_phrase_scores(spark, tiny_dir, fraction=1.0).toPandas()
    m = exact.merge(sampled, on="phrase")
    assert len(m) == len(exact) == len(sampled)
    assert (m.score_x - m.score_y).abs().max() < 1e-12


def test_sampled_scores_track_exact_scores(spark, small_dir):
    exact = find_phrases(read_count_rows(spark, small_dir)).toPandas()
    sampled = analysis.sampled_phrase_scores(spark, small_dir, fraction=0.5).toPandas()
    m = exact.merge(sampled, on="phrase")
    assert len(m) > 0.3 * len(exact)
    # Rankings of the two agree strongly for the phrases the sample saw.
    ranks_x = pd.Series(m.score_x).rank()
    ranks_y = pd.Series(m.score_y).rank()
    assert ranks_x.corr(ranks_y) > 0.5
