"""A hand-checked corpus: every intermediate table and the final scores."""

import pytest
from pyspark.sql import functions as F

from phraselab.operators import counting, scoring
from phraselab.plans.find import count_corpus, find_phrases, scores_of

UNIGRAMS = [("space", 1960, 40), ("space", 1970, 10), ("space", 1980, 10),
            ("race", 1960, 20), ("race", 1950, 5), ("race", 1990, 25),
            ("very", 1960, 30), ("very", 1961, 60), ("web", 1990, 50),
            ("The", 1960, 10), ("the", 1960, 500)]
BIGRAMS = [("space race", 1960, 15), ("space race", 1970, 2), ("space race", 1980, 1),
           ("very very", 1960, 3), ("very very", 1961, 8), ("web space", 1990, 17),
           ("The race", 1960, 2), ("the race", 1960, 12), ("race to", 1970, 7)]
SCHEMA = "ngram string, year int, match_count bigint"

EXPECTED_COUNTS = {
    ("The", 1, 10, 0), ("race", 1, 20, 30), ("space", 1, 40, 20), ("very", 1, 30, 60),
    ("web", 1, 0, 50), ("The race", 2, 2, 0), ("space race", 2, 15, 3),
    ("very very", 2, 3, 8), ("web space", 2, 0, 17)}
EXPECTED_TOTALS = {"v1": 5, "c1": 100, "b1": 160, "v2": 4, "c2": 20, "b2": 28}
# phrase: (score, phraseness, informativeness)
EXPECTED_SCORES = {
    "space race": (2.545558347567, 1.429574058519, 1.115984289048),
    "The race": (0.396544476154, 0.223257681014, 0.173286795140),
    "very very": (0.020823113059, 0.108031137019, -0.087208023961),
    "web space": (-0.007766453424, 0.100678950136, -0.108445403560),
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(UNIGRAMS + BIGRAMS, SCHEMA)


def test_counts(rows):
    got = {tuple(r) for r in counting.ngram_counts(rows).select("ngram", "n", "fg", "bg").collect()}
    assert got == EXPECTED_COUNTS


def test_totals(rows):
    corpus = count_corpus(rows)
    assert corpus.totals == EXPECTED_TOTALS


def test_word_counts(rows):
    corpus = count_corpus(rows)
    wc = scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2)
    got = {(r.phrase, r.role, r.fg, r.bg) for r in wc.collect()}
    assert got == {
        ("The race", "x", 10, 0), ("The race", "y", 20, 30),
        ("space race", "x", 40, 20), ("space race", "y", 20, 30),
        ("very very", "x", 30, 60), ("very very", "y", 30, 60),
        ("web space", "x", 0, 50), ("web space", "y", 40, 20)}


def test_probabilities(rows):
    corpus = count_corpus(rows)
    feats = scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)
    p = {r.phrase: r for r in scoring.smoothed_probabilities(feats, corpus.totals).collect()}
    assert p["space race"].p_fg_xy == pytest.approx(16 / 24, abs=1e-15)
    assert p["space race"].p_fg_x == pytest.approx(41 / 105, abs=1e-15)
    assert p["space race"].p_fg_y == pytest.approx(21 / 105, abs=1e-15)
    assert p["space race"].p_bg_xy == pytest.approx(4 / 32, abs=1e-15)
    assert p["web space"].p_fg_x == pytest.approx(1 / 105, abs=1e-15)


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_scores(rows, broadcast_rows):
    got = {r.phrase: r for r in scores_of(count_corpus(rows), broadcast_rows).collect()}
    assert set(got) == set(EXPECTED_SCORES)
    for phrase, (score, phr, inf) in EXPECTED_SCORES.items():
        assert got[phrase].score == pytest.approx(score, abs=1e-12)
        assert got[phrase].phraseness == pytest.approx(phr, abs=1e-12)
        assert got[phrase].informativeness == pytest.approx(inf, abs=1e-12)


def test_scores_without_checkpoint(rows):
    got = {r.phrase: r.score for r in find_phrases(rows, materialize=False).collect()}
    for phrase, (score, _, _) in EXPECTED_SCORES.items():
        assert got[phrase] == pytest.approx(score, abs=1e-12)


def test_probabilities_sum_to_one(rows):
    corpus = count_corpus(rows)
    feats = scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)
    s = scoring.smoothed_probabilities(feats, corpus.totals).agg(
        F.sum("p_fg_xy").alias("fg"), F.sum("p_bg_xy").alias("bg")).first()
    assert s.fg == pytest.approx(1.0, abs=1e-12)
    assert s.bg == pytest.approx(1.0, abs=1e-12)
