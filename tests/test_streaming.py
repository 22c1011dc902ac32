"""Streaming jobs on small made-up feeds: restarts, redelivered copies, late messages."""

import time
from datetime import datetime, timedelta

import pandas as pd

from phraselab.streaming import deltas as S

T0 = datetime(2026, 3, 2, 0, 0, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, S.DELTA_SCHEMA)


def _msg(i, ngram, year, delta, minutes, producer="scanner-00"):
    return (i, ngram, year, delta, producer, T0 + timedelta(minutes=minutes))


# Made-up increments; ids 2 and 3 arrive twice, id 5 has no n-gram, id 6 no year.
BATCH_1 = [_msg(1, "space race", 1960, 5, 1), _msg(2, "space", 1960, 3, 2),
           _msg(2, "space", 1960, 3, 2), _msg(3, "race", 1970, -1, 3),
           _msg(5, None, 1960, 9, 4), _msg(6, "web", None, 9, 5)]
BATCH_2 = [_msg(3, "race", 1970, -1, 3), _msg(4, " space  race", 1950, 2, 70, "scanner-01"),
           _msg(7, "the race", 1960, 4, 71)]


def test_dedup_survives_restart(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    _feed(spark, BATCH_1).coalesce(1).write.parquet(f"{land}/b1")
    first = S.dedup_deltas(spark, S.read_deltas(spark, f"{land}/*"), out)
    assert sorted(r.delta_id for r in first.collect()) == [1, 2, 3, 5, 6]
    _feed(spark, BATCH_2).coalesce(1).write.parquet(f"{land}/b2")
    # A second run with the same folder resumes from its checkpoint.
    second = S.dedup_deltas(spark, S.read_deltas(spark, f"{land}/*"), out)
    ids = [r.delta_id for r in second.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7]


def test_running_counts_apply_each_message_once(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    _feed(spark, BATCH_1).coalesce(1).write.parquet(f"{land}/b1")
    S.running_counts(spark, S.read_deltas(spark, f"{land}/*"), out)
    _feed(spark, BATCH_2).coalesce(1).write.parquet(f"{land}/b2")
    got = S.running_counts(spark, S.read_deltas(spark, f"{land}/*"), out)
    counts = {r.ngram: (r.n, r.fg, r.bg) for r in got.collect()}
    assert counts == {"space race": (2, 5, 2), "space": (1, 3, 0), "race": (1, 0, -1),
                      "the race": (2, 4, 0)}
    scores = {r.phrase for r in S.phrase_scores(got).collect()}
    assert scores == {"space race"}


def test_replayed_micro_batch_is_skipped(spark, scratch):
    table = S.AdditiveTable(spark, f"{scratch}/t", ["ngram"], ["fg", "bg"], S.COUNT_SCHEMA)
    batch = spark.createDataFrame([("w", 1, 2)], "ngram string, fg bigint, bg bigint")
    assert table.merge(batch, "stream-0", derive=S._with_class)
    assert not table.merge(batch, "stream-0", derive=S._with_class)
    assert [tuple(r) for r in table.current().collect()] == [("w", 1, 1, 2)]


def test_hourly_ingest_counts_distinct_messages(spark, scratch):
    land = f"{scratch}/landing"
    _feed(spark, BATCH_1 + BATCH_2).coalesce(1).write.parquet(land)
    got = S.hourly_ingest(spark, S.read_deltas(spark, land), f"{scratch}/out").toPandas()
    expect = (pd.DataFrame(BATCH_1 + BATCH_2, columns=["delta_id", "ngram", "year", "delta",
                                                       "producer", "event_time"])
              .drop_duplicates("delta_id"))
    expect["window_start"] = expect.event_time.dt.floor("h")
    expect = expect.groupby(["producer", "window_start"]).agg(
        deltas=("delta_id", "count"), total=("delta", "sum")).reset_index()
    got = got.sort_values(["producer", "window_start"]).reset_index(drop=True)
    assert list(got.deltas) == list(expect.deltas) and list(got.total) == list(expect.total)
    assert (got.window_end - got.window_start == pd.Timedelta(hours=1)).all()


def test_watermark_drops_messages_that_come_too_late(spark, scratch):
    land = f"{scratch}/landing"
    # Made-up feed in four deliveries. The front moves to 05:10 (watermark 03:10); Spark
    # filters late rows with the watermark of the previous micro-batch, so after one more
    # on-time delivery a message for 01:30 is dropped while one for 04:00 is kept.
    deliveries = [
        [_msg(1, "w", 1960, 1, 10), _msg(2, "w", 1960, 2, 70)],
        [_msg(3, "w", 1960, 4, 310)],
        [_msg(4, "w", 1960, 64, 320)],
        [_msg(5, "w", 1960, 8, 90), _msg(6, "w", 1960, 16, 240), _msg(7, "w", 1960, 32, 600)],
    ]
    for i, rows in enumerate(deliveries):
        _feed(spark, rows).coalesce(1).write.parquet(f"{land}/d{i}")
        time.sleep(1.1)  # distinct file times keep the delivery order
    stream = S.read_deltas(spark, f"{land}/*", max_files_per_trigger=1)
    got = S.watermarked_counts(spark, stream, f"{scratch}/out").toPandas()
    totals = {r.window_start.hour: r.total for r in got.itertuples()}
    assert totals == {0: 1, 1: 2, 4: 16, 5: 68}


def test_scores_refresh_per_micro_batch(spark, scratch):
    land, out = f"{scratch}/landing", f"{scratch}/out"
    _feed(spark, BATCH_1).coalesce(1).write.parquet(f"{land}/b1")
    first = {r.phrase for r in S.running_phrase_scores(
        spark, S.read_deltas(spark, f"{land}/*"), out).collect()}
    assert first == {"space race"}
    _feed(spark, BATCH_2 + [_msg(8, "race web", 1960, 3, 72), _msg(9, "web", 1960, 1, 72)]) \
        .coalesce(1).write.parquet(f"{land}/b2")
    second = S.running_phrase_scores(spark, S.read_deltas(spark, f"{land}/*"), out)
    counts = S.AdditiveTable(spark, f"{out}/counts", ["ngram"], ["fg", "bg"], S.COUNT_SCHEMA)
    expect = S.phrase_scores(counts.current()).toPandas()
    got = second.toPandas()
    assert sorted(got.phrase) == sorted(expect.phrase) == ["race web", "space race"]


def test_late_report_follows_file_then_row_order(spark, scratch):
    from phraselab.operators.arrival import late_messages
    # made-up feed stored as two files: the second file's late message must be measured
    # against the front of everything in the first file
    first = [_msg(1, "w", 1960, 1, 0), _msg(2, "w", 1960, 1, 600), _msg(3, "w", 1960, 1, 30)]
    second = [_msg(4, "w", 1960, 1, 500), _msg(2, "w", 1960, 1, 600), _msg(5, "w", 1960, 1, 700)]
    _feed(spark, first).coalesce(1).write.parquet(f"{scratch}/feed/part-a")
    _feed(spark, second).coalesce(1).write.parquet(f"{scratch}/feed/part-b")
    df = spark.read.parquet(f"{scratch}/feed/part-a", f"{scratch}/feed/part-b")
    got = {r.delta_id: r.lag_seconds for r in late_messages(df).collect()}
    assert got == {3: 570 * 60.0, 4: 100 * 60.0}


def test_bounded_dedup_forgets_old_ids(spark, scratch):
    land = f"{scratch}/landing"
    _feed(spark, BATCH_1 + BATCH_2).coalesce(1).write.parquet(land)
    got = S.dedup_deltas(spark, S.read_deltas(spark, land), f"{scratch}/out", horizon="48 hours")
    assert sorted(r.delta_id for r in got.collect()) == [1, 2, 3, 4, 5, 6, 7]
