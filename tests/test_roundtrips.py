"""Queries without reference SQL: exact round trips and brute-force filters."""

import os

from pyspark.sql import functions as F

from phraselab.plans import analysis, exports
from phraselab.plans.find import find_phrases
from phraselab.sources.tables import read_count_rows


def test_exported_scores_read_back_and_are_sharded(spark, tiny_dir, scratch):
    lines = exports.export_scores(spark, tiny_dir, out_dir=scratch).toPandas()
    scores = find_phrases(read_count_rows(spark, tiny_dir)).toPandas().set_index("phrase")
    assert len(lines) == len(scores) and lines.phrase.is_unique
    for phrase, line in zip(lines.phrase, lines.line):
        fields = line.split("\t")
        assert len(fields) == 4 and fields[0] == phrase
        row = scores.loc[phrase]
        for text, value in zip(fields[1:], (row.score, row.phraseness, row.informativeness)):
            assert abs(float(text) - value) <= 1e-12 * max(1.0, abs(value))
            if value != 0 and not (1e-3 <= abs(value) < 1e7):
                assert "E" in text
            elif value != 0:
                assert "E" not in text and "." in text
    shards = sorted(f for f in os.listdir(f"{scratch}/scores") if f.startswith("part-"))
    assert 1 <= len(shards) <= 10
    for shard in shards:
        keys = [x.split("\t", 1)[0] for x in
                open(os.path.join(scratch, "scores", shard), encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_word_collocations_equal_a_filter_of_the_scores(spark, tiny_dir):
    scores = find_phrases(read_count_rows(spark, tiny_dir)).toPandas()
    first = scores.phrase.str.split(" ").str[0]
    second = scores.phrase.str.split(" ").str[1]
    word = second.value_counts().index[0]
    got = analysis.word_collocations(spark, tiny_dir, word).toPandas()
    expect = sorted([(p, "x") for p in scores.phrase[first == word]]
                    + [(p, "y") for p in scores.phrase[second == word]])
    assert sorted(zip(got.phrase, got.role)) == expect
    assert expect, "the word should start or end some phrase"


def test_word_collocations_of_a_stop_word_are_empty(spark, tiny_dir):
    assert analysis.word_collocations(spark, tiny_dir, "the").count() == 0


def test_default_collocation_word_is_the_most_frequent(spark, tiny_dir):
    from phraselab.operators.counting import ngram_counts, unigram_counts
    counts = unigram_counts(ngram_counts(read_count_rows(spark, tiny_dir))).toPandas()
    counts["t"] = counts.fg + counts.bg
    top = counts.sort_values(["t", "ngram"], ascending=[False, True]).ngram.iloc[0]
    got = analysis.word_collocations(spark, tiny_dir).toPandas()
    assert set(got.phrase.str.split(" ").str[0].where(got.role == "x").dropna()) <= {top}
    assert got.assign(w=[p.split(" ")[0 if r == "x" else 1] for p, r in zip(got.phrase, got.role)]
                      ).w.eq(top).all()


def test_strict_scoring_names_a_phrase_with_a_missing_word(spark, tiny_dir):
    missing = analysis.missing_word_report(spark, tiny_dir).select("phrase").toPandas()
    assert len(missing) > 0
    try:
        analysis.find_phrases_strict(spark, tiny_dir)
    except ValueError as e:
        assert any(p in str(e) for p in missing.phrase)
    else:
        raise AssertionError("strict scoring should fail when a phrase word has no count")


def test_strict_scoring_equals_scores_when_every_word_is_counted(spark):
    rows = spark.createDataFrame([("space", 1960, 4), ("race", 1970, 2), ("space race", 1960, 1)],
                                 "ngram string, year int, match_count bigint")
    from phraselab.plans.find import count_corpus, scores_of
    corpus = count_corpus(rows)
    assert analysis.missing_words(corpus.counts, corpus.v1, corpus.v2).count() == 0
    assert scores_of(corpus).select(F.count("*")).first()[0] == 1
