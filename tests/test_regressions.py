"""Replays of old batches, tables of several files, and totals beyond 32 bits."""

import time

from pyspark.sql import functions as F
from phraselab.session import materialize
from phraselab.sources.versioned import AdditiveTable
from phraselab.streaming import deltas


def test_old_batches_are_still_skipped(spark, scratch):
    schema = "k string, v bigint"
    table = AdditiveTable(spark, f"{scratch}/t", ["k"], ["v"], schema)
    batch = spark.createDataFrame([("a", 1)], schema)
    assert all(table.merge(batch, f"b{i}") for i in range(5))
    again = AdditiveTable(spark, f"{scratch}/t", ["k"], ["v"], schema)
    assert not table.merge(batch, "b0") and not again.merge(batch, "b0")
    assert again.current().first()["v"] == 5


def test_stream_reads_a_table_of_several_files(spark, tiny_dir, scratch):
    table = spark.read.parquet(f"{tiny_dir}/count_deltas.parquet")
    table.repartition(3).write.parquet(f"{scratch}/count_deltas.parquet")
    got = deltas.dedup_deltas(spark, deltas.read_delta_table(spark, scratch), f"{scratch}/out")
    assert got.count() == table.select("delta_id").distinct().count() > 0


def test_stored_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = files.getAllFiles().size()
    materialize(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    until = time.time() + 20  # executors remove them in the background
    while files.getAllFiles().size() > before and time.time() < until:
        time.sleep(0.2)
    assert files.getAllFiles().size() <= before
