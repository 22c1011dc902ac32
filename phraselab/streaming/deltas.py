"""Structured Streaming jobs over count increments (``count_deltas``).

Delivery is at least once, so every job first drops repeated ``delta_id`` values with
streaming deduplication (keyed state in the state store; RocksDB keeps it on disk). Sinks
are exactly once across restarts:

* the file sink (its metadata log commits each micro-batch once), for deduplicated messages
  and for watermarked windows;
* ``foreachBatch`` into an :class:`~phraselab.sources.versioned.AdditiveTable` keyed by
  the stream's micro-batch id, for running counts and hourly ingest: a micro-batch retried
  after a failure carries the same id and is skipped by the table's batch log. Running
  scores are written the same way, as one snapshot per micro-batch.

Per micro-batch the increments are pre-aggregated by key before they touch the table, so
a hot phrase costs one row per batch, not one per message.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.functions.text import DEFAULT_STOPWORDS, class_of_key, has_stopword
from phraselab.operators.cleaning import foreground_year, with_tokens
from phraselab.plans.find import NoWordsError, counted, scores_of, top_k
from phraselab.sources import fs
from phraselab.sources.tables import table_path
from phraselab.sources.versioned import AdditiveTable, SnapshotTable

DELTA_SCHEMA = ("delta_id bigint, ngram string, year int, delta bigint, producer string, "
                "event_time timestamp")
COUNT_SCHEMA = "ngram string, n int, fg bigint, bg bigint"
INGEST_SCHEMA = ("producer string, window_start timestamp, window_end timestamp, "
                 "deltas bigint, total bigint")
DELIVERY_SCHEMA = DELTA_SCHEMA + ", delivered_at timestamp"
REDELIVERY_SCHEMA = "delta_id bigint, producer string, delivered_at timestamp, previous_at timestamp"
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, ngram string, "
                 "messages bigint, total bigint")


def read_deltas(spark: SparkSession, path: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, schema: str = DELTA_SCHEMA) -> DataFrame:
    """Count increments as a stream from a folder of Parquet files (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_delta_table(spark: SparkSession, data_dir: str, name: str = "count_deltas",
                     schema: str = DELTA_SCHEMA) -> DataFrame:
    """A feed table of a data folder, one file or a folder of them, as a stream."""
    path = table_path(data_dir, name)
    if fs.is_folder(spark, path):
        return read_deltas(spark, path, schema=schema)
    return read_deltas(spark, data_dir, file_glob=f"{name}.parquet", schema=schema)


def first_copies(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each message once, whatever number of copies arrive.

    By default every ``delta_id`` seen stays in state, which is exact for copies arriving
    at any delay. With ``horizon`` (such as ``"48 hours"``) ids are forgotten once the
    event-time watermark passes them, bounding the state; messages later than the
    horizon are then dropped as late.
    """
    if horizon is None:
        return stream.dropDuplicates(["delta_id"])
    return (stream.withWatermark("event_time", horizon)
            .dropDuplicatesWithinWatermark(["delta_id"]))


def _run(writer, wait: bool = True):
    q = writer.trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def dedup_deltas(spark: SparkSession, stream: DataFrame, out_dir: str,
                 horizon: str | None = None) -> DataFrame:
    """Appends the first copy of every message to ``out_dir/messages`` and returns them."""
    writer = (first_copies(stream, horizon).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/messages")
              .option("path", f"{out_dir}/messages"))
    _run(writer)
    return spark.read.schema(DELTA_SCHEMA).parquet(f"{out_dir}/messages")


def keyed_deltas(messages: DataFrame) -> DataFrame:
    """Valid messages (a token and a year) with their canonical key and class."""
    return (with_tokens(messages.where(F.col("year").isNotNull() & F.col("ngram").isNotNull()))
            .where(F.col("n_tokens") > 0))


def _batch_counts(batch: DataFrame) -> DataFrame:
    fg = foreground_year()
    return (keyed_deltas(batch)
            .groupBy(F.col("key").alias("ngram"))
            .agg(F.sum(F.when(fg, F.col("delta")).otherwise(F.lit(0))).alias("fg"),
                 F.sum(F.when(fg, F.lit(0)).otherwise(F.col("delta"))).alias("bg")))


def _with_class(df: DataFrame) -> DataFrame:
    return df.select("ngram", class_of_key("ngram").cast("int").alias("n"), "fg", "bg")


def running_counts(spark: SparkSession, stream: DataFrame, out_dir: str,
                   horizon: str | None = None) -> DataFrame:
    """Keeps foreground and background counts per key current as increments stream in.

    Each micro-batch is deduplicated, pre-aggregated by key and added to the count table
    under ``out_dir/counts``; returns the table after the stream has caught up.
    """
    table = AdditiveTable(spark, f"{out_dir}/counts", ["ngram"], ["fg", "bg"], COUNT_SCHEMA)
    name = "running-counts"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(_batch_counts(batch), f"{name}-{batch_id}", derive=_with_class)

    writer = (first_copies(stream, horizon).writeStream.foreachBatch(upsert)
              .outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/{name}"))
    _run(writer)
    return table.current()


SCORE_SCHEMA = "phrase string, score double, phraseness double, informativeness double"


def running_phrase_scores(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Phrase scores kept current as increments stream in.

    Each micro-batch is added to the count table, and the scores of the new count
    version are written as the next snapshot under ``out_dir/scores`` (the totals change
    with every batch, so every score can change). Returns the latest snapshot.
    """
    table = AdditiveTable(spark, f"{out_dir}/counts", ["ngram"], ["fg", "bg"], COUNT_SCHEMA)
    snapshots = SnapshotTable(spark, f"{out_dir}/scores", SCORE_SCHEMA)
    name = "running-scores"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(_batch_counts(batch), f"{name}-{batch_id}", derive=_with_class)
        try:
            scores = phrase_scores(table.current())
        except NoWordsError:
            # phrases but no words yet: no word model, so no scores until words arrive
            scores = spark.createDataFrame([], SCORE_SCHEMA)
        snapshots.replace(scores, f"{name}-{batch_id}")

    writer = (first_copies(stream).writeStream.foreachBatch(upsert).outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/{name}"))
    _run(writer)
    return snapshots.current()


def phrase_scores(counts: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Scores from a streamed count table: stop-word keys and keys with a negative count
    are dropped, then totals and scores follow the phrase finder."""
    tokens = F.split("ngram", " ")
    kept = counts.where(~has_stopword(tokens, stopwords)
                        & (F.col("fg") >= 0) & (F.col("bg") >= 0))
    return scores_of(counted(kept))


def hourly_ingest(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Per producer and hour of event time: distinct messages and their summed increments."""
    table = AdditiveTable(spark, f"{out_dir}/ingest", ["producer", "window_start", "window_end"],
                          ["deltas", "total"], INGEST_SCHEMA)
    name = "hourly-ingest"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        w = F.window("event_time", "1 hour")
        per = (batch.groupBy("producer", w.alias("w"))
               .agg(F.count(F.lit(1)).alias("deltas"), F.sum("delta").alias("total"))
               .select("producer", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "deltas", "total"))
        table.merge(per, f"{name}-{batch_id}")

    writer = (first_copies(stream).writeStream.foreachBatch(upsert).outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/{name}"))
    _run(writer)
    return table.current()


def watermarked_counts(spark: SparkSession, stream: DataFrame, out_dir: str,
                       lateness: str = "2 hours") -> DataFrame:
    """Hourly number and total of the increments of every word, written once each window is final.

    A window is final once an event ``lateness`` past its end was seen; until then its messages
    count, however late, and afterwards they are dropped. Copies of a message lie in the same
    window, so the state holds only the ids of windows that are still open.
    """
    once = (with_tokens(stream.withWatermark("event_time", lateness)
                        .withColumn("w", F.window("event_time", "1 hour"))
                        .dropDuplicates(["w", "delta_id"])))
    # Words are picked after the copies are dropped: every row moves the watermark, phrases too.
    agg = (once.where(F.col("n_tokens") == 1)
           .groupBy("w", F.col("key").alias("ngram"))
           .agg(F.count(F.lit(1)).alias("messages"), F.sum("delta").alias("total"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "ngram", "messages", "total"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir}/_checkpoint/windows")
              .option("path", f"{out_dir}/windows"))
    _run(writer)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{out_dir}/windows")


def redelivery_delays(spark: SparkSession, stream: DataFrame, out_dir: str, hours: int = 3) -> DataFrame:
    """Messages that came again within ``hours`` of their last delivery: which scanner, and how soon.

    ``stream`` has ``delta_id, producer, delivered_at`` in order of delivery. The feed is joined to itself
    on the message id within the time bound, so an id leaves the state once the bound has passed. Copies
    within one delivery count as one. Returns ``delta_id, producer, delivered_at, previous_at,
    delay_seconds``, one row per repeat; ``previous_at`` is the last delivery before it.
    """
    once = (stream.select("delta_id", "producer", "delivered_at").withWatermark("delivered_at", "1 second")
            .dropDuplicates(["delta_id", "delivered_at"]))
    earlier = once.select(F.col("delta_id").alias("_id"), F.col("delivered_at").alias("previous_at"))
    pairs = once.join(earlier, (F.col("delta_id") == F.col("_id")) & (F.col("previous_at") < F.col("delivered_at"))
                      & (F.col("delivered_at") <= F.col("previous_at") + F.expr(f"interval {hours} hours"))).drop("_id")
    _run(pairs.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/_checkpoint/redeliveries").option("path", f"{out_dir}/redeliveries"))
    # a third delivery is paired with both earlier ones; the later of them is the last before it
    last = (spark.read.schema(REDELIVERY_SCHEMA).parquet(f"{out_dir}/redeliveries")
            .groupBy("delta_id", "delivered_at").agg(F.min("producer").alias("producer"), F.max("previous_at").alias("previous_at")))
    delay = (F.unix_micros("delivered_at") - F.unix_micros("previous_at")) / 1e6
    return last.select("delta_id", "producer", "delivered_at", "previous_at", delay.alias("delay_seconds"))


def top_phrases(scores: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best phrases of a score table with their rank."""
    return top_k(scores, k)
