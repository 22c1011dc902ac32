"""Behaviour at the edges: stop words, foreground split, whitespace, classes, overflow,
text layouts, line validation and output folders."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from phraselab.operators import counting
from phraselab.plans.find import count_corpus, find_phrases
from phraselab.plans.staged import StageError, run_staged
from phraselab.sources import lines as line_parser, textio

SCHEMA = "ngram string, year int, match_count bigint"


def counts_of(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.ngram: (r.n, r.fg, r.bg) for r in counting.ngram_counts(df, **kw).collect()}


def test_stopwords_are_whole_case_sensitive_tokens(spark):
    got = counts_of(spark, [("The", 1960, 1), ("the", 1960, 1), ("the_DET", 1960, 1),
                            ("there race", 1960, 1), ("race the", 1960, 1)])
    assert set(got) == {"The", "the_DET", "there race"}


def test_only_1960_is_foreground(spark):
    got = counts_of(spark, [("w", 1950, 1), ("w", 1960, 2), ("w", 1961, 4), ("w", 19600, 8),
                            ("w", 0, 16)])
    assert got["w"] == (1, 2, 29)


def test_whitespace_is_normalised_and_nbsp_kept(spark):
    got = counts_of(spark, [(" space ", 1970, 1), ("space", 1960, 2), ("space\t race", 1960, 3),
                            ("space  race ", 1970, 4), ("space\u00a0race", 1960, 5)])
    assert got["space"] == (1, 2, 1)
    assert got["space race"] == (2, 3, 4)
    assert got["space\u00a0race"] == (1, 5, 0)


def test_invalid_rows_are_skipped(spark):
    got = counts_of(spark, [(None, 1960, 1), ("", 1960, 1), ("   ", 1960, 1), ("w", None, 1),
                            ("w", 1960, None), ("w", 1960, -3), ("w", 1960, 0), ("w", 1970, 2)])
    assert got == {"w": (1, 0, 2)}


def test_three_tokens_count_as_a_phrase_scored_on_first_two(spark):
    rows = [("space", 1960, 40), ("race", 1960, 20), ("web", 1960, 3),
            ("space race", 1960, 15), ("space race web", 1960, 1)]
    corpus = count_corpus(spark.createDataFrame(rows, SCHEMA))
    assert corpus.totals["v2"] == 2 and corpus.totals["c2"] == 16
    scores = {r.phrase for r in find_phrases(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert scores == {"space race", "space race web"}


def test_phrase_with_missing_word_scores_with_zero(spark):
    rows = [("space", 1960, 40), ("space junk", 1960, 1)]
    got = find_phrases(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1 and got[0].phrase == "space junk"


def test_comma_is_an_ordinary_character(spark):
    got = counts_of(spark, [("1,000", 1960, 4), ("1,000 race", 1960, 1)])
    assert got == {"1,000": (1, 4, 0), "1,000 race": (2, 1, 0)}


def test_sum_overflow_raises(spark):
    df = spark.createDataFrame([("web", 1970, 9223372036854775807), ("web", 1980, 1)], SCHEMA)
    with pytest.raises(Exception, match="overflow"):
        counting.ngram_counts(df).collect()


def test_no_phrases_gives_no_scores(spark):
    rows = [("space", 1960, 4)]
    assert find_phrases(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_phrases_without_words_raise(spark):
    rows = [("space race", 1960, 4)]
    with pytest.raises(ValueError, match="word model is empty"):
        find_phrases(spark.createDataFrame(rows, SCHEMA))


def test_count_text_layout_and_readback(spark, scratch):
    rows = [("space", 1960, 40), ("space", 1970, 10), ("space race", 1960, 15)]
    counts = counting.ngram_counts(spark.createDataFrame(rows, SCHEMA))
    textio.write_counts(counts, scratch, shards=3)
    uni = [r.value for r in spark.read.text(f"{scratch}/unigram_processed").collect()]
    bi = [r.value for r in spark.read.text(f"{scratch}/bigram_processed").collect()]
    assert uni == ["space\tBx=10,Cx=40"]
    assert bi == ["space race\tBxy=0,Cxy=15"]
    back = textio.read_counts(spark, [f"{scratch}/unigram_processed", f"{scratch}/bigram_processed"])
    assert {tuple(r) for r in back.collect()} == {("space", 1, 40, 10), ("space race", 2, 15, 0)}
    with pytest.raises(Exception):
        textio.write_counts(counts, scratch, shards=3)


def test_malformed_count_text_raises(spark, scratch):
    # a made-up broken line: the tags of words and phrases are mixed
    spark.createDataFrame([("space\tBx=1,Cxy=2",)], "value string").write.text(f"{scratch}/bad")
    with pytest.raises(Exception, match="malformed count line"):
        textio.read_counts(spark, f"{scratch}/bad").collect()


def test_totals_file_roundtrip_and_missing_file(spark, scratch):
    totals = spark.createDataFrame([(5, 100, 160, 4, 20, 28)],
                                   "v1 bigint, c1 bigint, b1 bigint, v2 bigint, c2 bigint, b2 bigint")
    textio.write_totals(totals, f"{scratch}/totals")
    files = [f for f in os.listdir(f"{scratch}/totals") if f.startswith("part-")]
    assert len(files) == 1
    lines = open(os.path.join(scratch, "totals", files[0])).read().splitlines()
    assert lines == ["unigramVocabSize\t5", "unigramForeGroundCountSize\t100",
                     "unigramBackGroundCountSize\t160", "bigramVocabSize\t4",
                     "bigramForeGroundCountSize\t20", "bigramBackGroundCountSize\t28"]
    assert tuple(textio.read_totals(spark, f"{scratch}/totals").first()) == (5, 100, 160, 4, 20, 28)
    with pytest.raises(AnalysisException):
        textio.read_totals(spark, f"{scratch}/absent").collect()


def test_score_text_is_sorted_per_shard_in_jvm_notation(spark, scratch):
    df = spark.createDataFrame(
        [("b c", 1e-4, 0.25, -2.5e-5), ("a b", 12345678.0, 0.001, 1.5)],
        "phrase string, score double, phraseness double, informativeness double")
    textio.write_scores(df, f"{scratch}/scores", shards=1)
    text = [r.value for r in spark.read.text(f"{scratch}/scores").collect()]
    assert text == ["a b\t1.2345678E7\t0.001\t1.5", "b c\t1.0E-4\t0.25\t-2.5E-5"]


LINES = [
    ("f", 1, "\ufeffspace\t1960\t40\t3"), ("f", 2, "space race\t 1960 \t15\r"),
    ("f", 3, ""), ("f", 4, "web\t1960"), ("f", 5, "\t1960\t1"), ("f", 6, "web\tx\t1"),
    ("f", 7, "web\t1960\t-1"), ("f", 8, "web\t1960\t1,000"), ("f", 9, "web\t1960.5\t1"),
    ("f", 10, "web\t+1970\t99999999999999999999"), ("f", 11, "web\t1980\t2\t9\t9"),
    ("f", 12, '"web\t1960\t3'), ("f", 13, "ngram\tyear\tmatch_count"),
]


def test_line_validation_reasons(spark):
    df = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    ok = {r.line_no: (r.ngram, r.year, r.cnt) for r in line_parser.parse_count_lines(df).collect()}
    bad = {r.line_no: r.reason for r in line_parser.quarantine_count_lines(df).collect()}
    assert ok == {1: ("space", 1960, 40), 2: ("space race", 1960, 15), 11: ("web", 1980, 2),
                  12: ('"web', 1960, 3)}
    assert bad == {3: "too_few_fields", 4: "too_few_fields", 5: "empty_ngram", 6: "bad_year",
                   7: "bad_count", 8: "bad_count", 9: "bad_year", 10: "bad_count",
                   13: "bad_year"}


def test_staged_run_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame(LINES, "file string, line_no bigint, line string")
    first = run_staged(spark, df, scratch)
    assert first.count() == 1
    with pytest.raises(StageError):
        run_staged(spark, df, scratch)


def test_foreground_predicate_is_a_parameter(spark):
    rows = spark.createDataFrame([("w", 1950, 1), ("w", 1960, 2)], SCHEMA)
    got = counting.ngram_counts(rows, is_fg=F.col("year") == 1950).first()
    assert (got.fg, got.bg) == (1, 2)


def test_reading_count_files(spark, scratch):
    good = ["space\t1960\t40", "space race\t1970\t2\t1", "web\t1980\t2\t9\t9"]
    spark.createDataFrame([(x,) for x in good], "value string").coalesce(1).write.text(f"{scratch}/ok")
    got = {tuple(r) for r in line_parser.read_count_files(spark, f"{scratch}/ok").collect()}
    assert got == {("space", 1960, 40), ("space race", 1970, 2), ("web", 1980, 2)}
    # a made-up file with one broken line
    spark.createDataFrame([(x,) for x in good + ["web\tx\t1"]], "value string") \
        .coalesce(1).write.text(f"{scratch}/bad")
    with pytest.raises(Exception, match="malformed count line"):
        line_parser.read_count_files(spark, f"{scratch}/bad").collect()
    kept = line_parser.read_count_files(spark, f"{scratch}/bad", on_malformed="drop")
    assert kept.count() == 3


def test_foreground_can_keep_the_largest_row(spark):
    rows = [("space", 1960, 40), ("space", 1960, 7), ("space", 1970, 1)]
    assert counts_of(spark, rows)["space"] == (1, 47, 1)
    assert counts_of(spark, rows, fg_agg="max")["space"] == (1, 40, 1)


def test_shards_hold_each_key_once_in_order(spark):
    from phraselab.sources.textio import shard_sorted
    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)], "key string")
    parts = shard_sorted(df, "key", 5).rdd.glom().map(lambda p: [r.key for r in p]).collect()
    assert len(parts) == 5
    seen = [set(p) for p in parts]
    assert sum(len(s) for s in seen) == 37
    assert all(p == sorted(p) for p in parts)


def test_staged_run_stops_at_the_first_failing_stage(spark, scratch):
    # made-up lines whose counts overflow a 64-bit sum in the counting stage
    lines = [("f", 1, "web\t1970\t9223372036854775807"), ("f", 2, "web\t1980\t1"),
             ("f", 3, "space race\t1960\t2")]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    with pytest.raises(StageError, match="stage counts failed"):
        run_staged(spark, df, scratch)
    assert os.path.isdir(os.path.join(scratch, "checked_lines"))
    for later in ("totals", "word_counts", "scores"):
        assert not os.path.exists(os.path.join(scratch, later))
