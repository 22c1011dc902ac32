"""Jobs over the count-increment feed.

The streaming jobs read ``count_deltas`` as a stream, run it to the end of what is there
(``availableNow``), and return the final state of their sink. Their outputs and stream
checkpoints go below a fresh folder of the shared checkpoint root unless one is given; run
again with the same folder, a job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phraselab.operators.arrival import late_messages
from phraselab.session import new_run_dir
from phraselab.sources.tables import read_table
from phraselab.streaming import deltas as S


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_run_dir(spark, name)


def stream_dedup_deltas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every message of the feed exactly once, despite repeated delivery."""
    return S.dedup_deltas(spark, S.read_delta_table(spark, data_dir),
                          _out(spark, out_dir, "dedup-deltas"))


def stream_running_counts(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Foreground and background counts per key, maintained as increments stream in."""
    return S.running_counts(spark, S.read_delta_table(spark, data_dir),
                            _out(spark, out_dir, "running-counts"))


def stream_phrase_scores(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Phrase scores over the streamed counts, refreshed after every micro-batch."""
    return S.running_phrase_scores(spark, S.read_delta_table(spark, data_dir),
                                   _out(spark, out_dir, "phrase-scores"))


def stream_top_phrases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The twenty best phrases of the 1960 foreground over the streamed counts."""
    return S.top_phrases(stream_phrase_scores(spark, data_dir, out_dir), 20)


def stream_hourly_ingest(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Per scanner and hour of counting time: distinct messages and their summed size."""
    return S.hourly_ingest(spark, S.read_delta_table(spark, data_dir),
                           _out(spark, out_dir, "hourly-ingest"))


def stream_watermarked_counts(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Hourly per-key totals with a two-hour lateness allowance, each window written once."""
    return S.watermarked_counts(spark, S.read_delta_table(spark, data_dir),
                                _out(spark, out_dir, "watermarked-counts"))


def stream_redelivery_delays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which scanners send messages again within three hours, and how soon."""
    stream = S.read_delta_table(spark, data_dir, "delta_deliveries", S.DELIVERY_SCHEMA)
    return S.redelivery_delays(spark, stream, _out(spark, out_dir, "redelivery-delays"))


def late_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than an hour behind the feed's event-time front."""
    return late_messages(read_table(spark, data_dir, "count_deltas"))
