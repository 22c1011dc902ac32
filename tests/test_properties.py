"""Laws the jobs must keep: independence of row order and partitioning, agreement of the
staged file-to-file run with the in-memory run, and of every join strategy."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from phraselab.operators import joins, scoring
from phraselab.operators.cleaning import filter_stopwords
from phraselab.operators.counting import ngram_counts
from phraselab.plans.find import count_corpus, find_phrases, scores_of
from phraselab.plans.staged import StagedRun, run_staged
from phraselab.sources.lines import parse_count_lines
from phraselab.sources.tables import read_count_lines, read_count_rows
from tests.helpers import assert_same


def _scores_pdf(df):
    return df.select("phrase", "score", "phraseness", "informativeness").toPandas()


def test_row_order_and_partitioning_change_nothing(spark, tiny_dir):
    rows = read_count_rows(spark, tiny_dir)
    base = _scores_pdf(find_phrases(rows))
    shuffled = rows.repartition(13).orderBy(F.rand(7))
    assert_same(_scores_pdf(find_phrases(shuffled)), base, tol=1e-12)
    single = rows.coalesce(1)
    assert_same(_scores_pdf(find_phrases(single)), base, tol=1e-12)


def test_probabilities_sum_to_one(spark, small_dir):
    corpus = count_corpus(read_count_rows(spark, small_dir))
    feats = scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)
    s = scoring.smoothed_probabilities(feats, corpus.totals).agg(
        F.sum("p_fg_xy").alias("fg"), F.sum("p_bg_xy").alias("bg"),
        F.min(F.least("p_fg_xy", "p_fg_x", "p_fg_y", "p_bg_xy")).alias("lo"),
        F.max(F.greatest("p_fg_xy", "p_fg_x", "p_fg_y", "p_bg_xy")).alias("hi")).first()
    assert s.fg == pytest.approx(1.0, abs=1e-9)
    assert s.bg == pytest.approx(1.0, abs=1e-9)
    assert 0 < s.lo and s.hi <= 1


def test_counts_conserve_the_filtered_input(spark, tiny_dir):
    rows = read_count_rows(spark, tiny_dir)
    counts = ngram_counts(rows)
    total = counts.agg(F.sum(F.col("fg") + F.col("bg"))).first()[0]
    assert total == filter_stopwords(rows).agg(F.sum("match_count")).first()[0]


def test_word_count_rows_are_twice_the_phrases(spark, tiny_dir):
    corpus = count_corpus(read_count_rows(spark, tiny_dir))
    wc = scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2)
    assert wc.count() == 2 * corpus.v2


def test_staged_run_equals_direct_run(spark, small_dir, scratch):
    lines = read_count_lines(spark, small_dir)
    staged = _scores_pdf(run_staged(spark, lines, scratch))
    parsed = parse_count_lines(lines).select("ngram", "year", F.col("cnt").alias("match_count"))
    direct = _scores_pdf(find_phrases(parsed))
    assert_same(staged, direct, tol=1e-12)


def test_staged_run_resumes_after_a_stop(spark, tiny_dir, scratch):
    lines = read_count_lines(spark, tiny_dir)
    complete = _scores_pdf(run_staged(spark, lines, f"{scratch}/complete"))
    out = f"{scratch}/stopped"
    StagedRun(spark, out).run(lines, until="totals")
    # A word-count folder left half written by the stop, made up for this test.
    spark.createDataFrame([("partial",)], "value string").write.text(f"{out}/word_counts/_temporary")
    before = sorted(p.name for p in Path(out).iterdir())
    resumed = _scores_pdf(run_staged(spark, lines, out, resume=True))
    assert_same(resumed, complete, tol=1e-12)
    after = sorted(p.name for p in Path(out).iterdir())
    assert set(before) <= set(after)
    assert any(n.startswith("word_counts.retry-") for n in after)


def test_split_hot_keys_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"w{i % 7}") for i in range(300)] + [(999, None)],
        "id int, k string")
    right = spark.createDataFrame([("hot", 1), ("w0", 2), ("w3", 3)], "rk string, v int")
    plain = left.join(right, left.k == right.rk, "left").select("id", "v").toPandas()
    split = joins.lookup_join(left, "k", right, "rk", right_rows=3, left_rows=301,
                              broadcast_rows=0, hot=["hot"]).select("id", "v").toPandas()
    assert_same(split, plain)
    found = joins.hot_keys(left, "k", 301, min_rows=50)
    assert found == ["hot"]


def test_all_join_strategies_give_the_same_scores(spark, tiny_dir):
    corpus = count_corpus(read_count_rows(spark, tiny_dir))
    broadcast = _scores_pdf(scores_of(corpus))
    shuffled = _scores_pdf(scores_of(corpus, broadcast_rows=0))
    assert_same(shuffled, broadcast, tol=1e-12)


def test_scores_with_hot_words_split_off(spark, tiny_dir, monkeypatch):
    corpus = count_corpus(read_count_rows(spark, tiny_dir))
    broadcast = _scores_pdf(scores_of(corpus))
    # with a low floor and many tasks, every word in more than a task's share of the
    # phrases counts as hot
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        phrases = corpus.counts.where("n = 2").select(
            F.explode(F.split("ngram", " ")).alias("w"))
        assert joins.hot_keys(phrases, "w", 2 * corpus.v2)
        split = _scores_pdf(scores_of(corpus, broadcast_rows=0))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(split, broadcast, tol=1e-12)


def test_long_stop_lists_take_the_anti_join_path(spark, tiny_dir, monkeypatch):
    from phraselab.plans import analysis
    literal = _scores_pdf(analysis.find_phrases_custom_stoplist(spark, tiny_dir, "extended"))
    monkeypatch.setattr(analysis, "MAX_LITERAL_STOPWORDS", 0)
    joined = _scores_pdf(analysis.find_phrases_custom_stoplist(spark, tiny_dir, "extended"))
    assert_same(joined, literal, tol=1e-12)


def test_unknown_stop_list_raises(spark, tiny_dir):
    from phraselab.plans import analysis
    with pytest.raises(ValueError, match="unknown stop-word list"):
        analysis.find_phrases_custom_stoplist(spark, tiny_dir, "no-such-list")


@pytest.mark.parametrize("hot", [[], ["k1"]])
def test_larger_lookups_take_more_tasks(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    left = spark.range(400).selectExpr("id", "concat('k', id % 50) AS k")
    right = spark.createDataFrame([("k1", 5), ("k2", 6)], "rk string, v long")
    found = joins.lookup_join(left, "k", right, "rk", right_rows=2, left_rows=400, broadcast_rows=0, hot=hot)
    assert found.rdd.getNumPartitions() == 40
    assert sorted((r.id % 50, r.v) for r in found.collect() if r.v) == [(1, 5)] * 8 + [(2, 6)] * 8


def test_word_lookups_carry_only_phrases_and_counts(spark, monkeypatch):
    counts = spark.createDataFrame([("red", 1, 2, 3), ("red fox", 2, 1, 4)], "ngram string, n int, fg long, bg long")
    carried, join = [], scoring.lookup_join
    monkeypatch.setattr(scoring, "lookup_join", lambda left, *a, **k: carried.append(left.columns) or join(left, *a, **k))
    assert [tuple(r) for r in scoring.phrase_features(counts, 1, 1, broadcast_rows=0).collect()] == [("red fox", 1, 4, 2, 3, 0, 0)]
    assert carried[0] == ["phrase", "xy_fg", "xy_bg"]
