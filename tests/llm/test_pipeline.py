"""Stages of the corpus pipeline on small tables. All texts here are made up for the tests."""

import os

import pytest

import corpus_pipeline as pipeline

PASSAGE = " ".join(f"exam{i}" for i in range(12))


@pytest.fixture
def folder(spark, scratch):
    """A data folder with a benchmark table."""
    items = [(1, PASSAGE), (2, "which of these nine words ends the short question"), (3, "the sea")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def kept(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return sorted(r.text for r in stage(spark, docs, folder).collect())


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, folder):
    plain = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(4)]
    rows = [(i, t, "en") for i, t in zip((None, None, 7, 7), plain)]
    copies = [(None, plain[0], "en"), (7, plain[2], "en")]
    assert kept(pipeline.keep_one_of_near_copies, spark, rows + copies, folder) == plain
    leaks = [(None, f"x {PASSAGE}", "en"), (7, f"y {PASSAGE}", "en")]
    assert kept(pipeline.drop_benchmark_passages, spark, rows + leaks, folder) == plain
    assert kept(pipeline.keep_known_language, spark, rows + [(None, "12 !?", None), (7, "34", None)], folder) == plain


def test_documents_with_a_whole_short_benchmark_text_are_dropped(spark, folder):
    clean = ["just the sea, the sea, the sea", "which of these nine words ends the short"]
    leak = "Q: Which of these nine words ends the short question? A: none"
    assert kept(pipeline.drop_benchmark_passages, spark, [(i, t, "en") for i, t in enumerate([*clean, leak])], folder) == clean


def test_texts_in_languages_never_learned_are_dropped(spark, folder):
    english = ["The wind came from the sea and the people went home before the rain.", "They read the letter and "
               "then wrote an answer to their friends in the town.", "OK then."]
    other = ["Это обычный текст о погоде и о том, что люди делали вчера вечером. " * 4, "这是一个普通的中文文本，讲述天气以及人们昨天晚上所做的事情。" * 6]
    rows = [(i, t, "en") for i, t in enumerate(english)] + [(None, t, None) for t in other]
    assert kept(pipeline.keep_known_language, spark, rows, folder) == sorted(english)
