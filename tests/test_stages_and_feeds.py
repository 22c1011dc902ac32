"""Staged runs from count files, repeated deliveries, weighted judgments and case folding."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from phraselab.functions.text import fold_case
from phraselab.operators.joins import lookup_join
from phraselab.plans.count_files import run_count_files_staged, score_count_files
from phraselab.plans.staged import StagedRun, StageError, run_staged
from phraselab.sources import textio
from phraselab.streaming import deltas as S

# Made-up count lines, one of them without a year.
WORDS = ["space\t1960\t4", "race\t1970\t2", "moon\t1960\t1", "broken line"]
PHRASES = ["space race\t1960\t3", "moon race\t1980\t2\t1", "the moon\t1960\t9"]


def _count_files(folder):
    paths = []
    for name, lines in (("words.txt", WORDS), ("phrases.txt", PHRASES)):
        paths.append([f"{folder}/{name}"])
        with open(paths[-1][0], "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    return paths


def _folders(scratch):
    return [f"{scratch}/{n}" for n in ("counts", "all_totals", "of_words", "best")]


def test_count_files_run_in_stages_into_named_folders(spark, scratch):
    words, phrases = _count_files(scratch)
    got = {r.table_name: (r.lines, r.fg, r.bg)
           for r in run_count_files_staged(spark, words, phrases, *_folders(scratch)).collect()}
    assert got == {"unigram_processed": (3, 5, 2), "bigram_processed": (2, 3, 2), "totals": (6, None, None),
                   "word_counts": (4, 5, 4), "scores": (2, None, None)}
    direct = score_count_files(spark, words, phrases, f"{scratch}/direct")
    staged = textio.read_scores(spark, f"{scratch}/best")
    assert sorted(staged.collect()) == sorted(direct.collect())
    rejected = spark.read.parquet(f"{scratch}/counts/checked_lines").where("not accepted").collect()
    assert [(r.line, r.reason, r.file.endswith("words.txt")) for r in rejected] == [("broken line", "too_few_fields", True)]


def test_count_files_refuse_existing_folders_and_missing_files(spark, scratch):
    words, phrases = _count_files(scratch)
    os.mkdir(f"{scratch}/best")
    with pytest.raises(FileExistsError):
        run_count_files_staged(spark, words, phrases, *_folders(scratch))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_count_files_staged(spark, [f"{scratch}/none.txt"], phrases, *_folders(f"{scratch}/new"))
    with pytest.raises(ValueError):
        run_count_files_staged(spark, words, phrases, *[f"{scratch}/one"] * 4)
    assert not os.path.exists(f"{scratch}/counts") and not os.path.exists(f"{scratch}/new")


def test_a_stop_inside_a_stage_leaves_the_official_names_to_the_resumed_run(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(WORDS + PHRASES)],
                                  "file string, line_no bigint, line string")
    write = textio.write_sorted_text

    def stops_at_phrases(frame, key, path, shards):
        if textio.BIGRAM_DIR in path:
            os.makedirs(f"{path}/_temporary/0")
            raise OSError("the disk is gone")
        write(frame, key, path, shards)

    with monkeypatch.context() as patch:
        patch.setattr(textio, "write_sorted_text", stops_at_phrases)
        with pytest.raises(StageError):
            run_staged(spark, lines, scratch)
    assert not os.path.exists(f"{scratch}/{textio.BIGRAM_DIR}")
    done = os.stat(f"{scratch}/{textio.UNIGRAM_DIR}/_SUCCESS").st_mtime_ns
    run = StagedRun(spark, scratch, resume=True)
    assert run.run(lines).count() == 2
    assert os.stat(f"{scratch}/{textio.UNIGRAM_DIR}/_SUCCESS").st_mtime_ns == done
    assert all(path.endswith(f"/{name}") for name, path in run.location.items())


def _delivery(hour, *ids):
    at = dt.datetime(2026, 3, 9, hour)
    return [(i, "word", 1960, 1, f"scanner-{i}", at, at) for i in ids]


def test_redelivery_delays_survive_restarts(spark, scratch):
    # id 1 comes again after 2, 1 and 4 hours, id 2 twice in one delivery and after exactly 3 hours
    feed = [_delivery(1, 1, 2, 2, 3), _delivery(3, 1), _delivery(4, 1, 2), _delivery(8, 1, 4)]
    for i, rows in enumerate(feed):
        spark.createDataFrame(rows, S.DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{i}")
        stream = S.read_deltas(spark, f"{scratch}/feed/*", schema=S.DELIVERY_SCHEMA)
        got = S.redelivery_delays(spark, stream, f"{scratch}/out")
    assert sorted((r.delta_id, r.producer, r.delivered_at.hour, r.previous_at.hour, r.delay_seconds) for r in got.collect()) == [
        (1, "scanner-1", 3, 1, 7200.0), (1, "scanner-1", 4, 3, 3600.0), (2, "scanner-2", 4, 1, 10800.0)]


def _consensus(votes, rounds):
    items = {}
    for phrase, judge, label in votes:
        items.setdefault(phrase, {})[judge] = label
    p = {i: sum(v.values()) / len(v) for i, v in items.items()}
    for _ in range(rounds):
        prior, rates, new = sum(p.values()) / len(p), {}, {}
        for judge in {j for v in items.values() for j in v}:
            own = [(p[i], v[judge]) for i, v in items.items() if judge in v]
            rates[judge] = ((8 + sum(q for q, yes in own if yes)) / (10 + sum(q for q, _ in own)),
                            (8 + sum(1 - q for q, yes in own if not yes)) / (10 + sum(1 - q for q, _ in own)))
        for i, v in items.items():
            true, false = prior, 1 - prior
            for judge, yes in v.items():
                hit, reject = rates[judge]
                true *= hit if yes else 1 - hit
                false *= 1 - reject if yes else reject
            new[i] = true / (true + false)
        p = new
    return p, rates


def test_case_folding_ignores_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag("tr"))
        row = spark.createDataFrame([("TITLE ÉI",)], "t string").select(fold_case("t").alias("t")).first()
    finally:
        locale.setDefault(before)
    assert row.t == "title éi"


def test_hot_keys_are_looked_up_in_one_pass(spark, scratch):
    left = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 50), ("absent", 51), (None, 52)], "k string, v int")
    spark.createDataFrame([("hot", 1), ("cold", 2), ("other", 3)], "w string, n int").write.parquet(f"{scratch}/words")
    right = spark.read.parquet(f"{scratch}/words")
    got = lookup_join(left, "k", right, "w", right_rows=3, left_rows=53, broadcast_rows=0, hot=["hot", "absent"])
    assert sorted((r.v, r.w, r.n) for r in got.collect()) == [(i, "hot", 1) for i in range(50)] + [
        (50, "cold", 2), (51, None, None), (52, None, None)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert got.where(F.col("k") == "hot").count() == 50
