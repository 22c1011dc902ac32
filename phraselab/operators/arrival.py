"""Arrival-order analysis of a message table: which messages came far behind the front.

The arrival order is the stored order of the table (file, then row within the file, as
read from Parquet's ``_metadata``). The front seen by a message is the largest event time of
all messages stored before it: a prefix maximum, computed without a global window:

1. rows are grouped into fixed-size blocks of consecutive positions;
2. each block's maximum is a small table; a window over it gives, for every block, the
   maximum of all earlier blocks (one row per block, broadcast back);
3. a window partitioned by block gives the maximum of earlier rows in the same block.

No task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Up to this many input files, the file numbering is broadcast to the scan.
MAX_BROADCAST_FILES = 1_000_000
# Rows per block of the prefix maximum (bounds the rows one window task holds).
BLOCK_ROWS = 1_000_000
# Files of the table are numbered in name order; positions stay unique below 2^40 rows a file.
_FILE_SHIFT = 40


def with_arrival_position(df: DataFrame) -> DataFrame:
    """``df`` read from Parquet files, plus ``pos``: its place in the stored order.

    Files are numbered in path order. The numbering comes from the paths the scan itself
    reports (a metadata-only pass, one row per file), so it always matches them, and it is
    broadcast back: its size is the number of files.
    """
    with_file = (df.withColumn("_file", F.col("_metadata.file_path"))
                 .withColumn("_row", F.col("_metadata.row_index")))
    files = with_file.select("_file").distinct()
    numbered = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1)
                            .cast("bigint").alias("_file_no"))
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        numbered = F.broadcast(numbered)
    return (with_file.join(numbered, "_file")
            .withColumn("pos", F.shiftleft("_file_no", _FILE_SHIFT) + F.col("_row"))
            .drop("_file", "_file_no", "_row"))


def with_front(df: DataFrame, time_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``front``: the maximum ``time_col`` over all rows with a smaller ``pos``."""
    blocked = df.withColumn("_blk", F.floor(F.col("pos") / F.lit(block_rows)).cast("bigint"))
    blocks = blocked.groupBy("_blk").agg(F.max(time_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before_block = blocks.select("_blk", F.max("_bmax").over(earlier).alias("_prev"))
    within = Window.partitionBy("_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(F.broadcast(before_block), "_blk")
            .withColumn("front", F.greatest(F.col("_prev"), F.max(time_col).over(within)))
            .drop("_blk", "_prev"))


def late_messages(messages: DataFrame, lag_hours: float = 1.0,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(delta_id, producer, event_time, front, lag_seconds) for first copies whose event
    time is more than ``lag_hours`` behind the front."""
    positioned = with_arrival_position(messages).select("delta_id", "producer", "event_time", "pos")
    first = positioned.groupBy("delta_id").agg(F.min("pos").alias("pos"))
    fronted = with_front(positioned, "event_time", block_rows)
    lag = (F.unix_micros("front") - F.unix_micros("event_time")) / F.lit(1e6)
    return (fronted.join(first, ["delta_id", "pos"], "left_semi")
            .where(F.unix_micros("event_time")
                   < F.unix_micros("front") - F.lit(int(lag_hours * 3_600_000_000)))
            .select("delta_id", "producer", "event_time", "front", lag.alias("lag_seconds")))
