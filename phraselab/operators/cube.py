"""An overview of the corpus by class, decade and count file, kept up to date file by file.

Rows become one summary per class, decade and file: exact sums and a sketch of the distinct keys. All
subtotals follow from the summaries, so a new file is summarised by itself and old rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.operators.cleaning import valid_keyed_rows
from phraselab.operators.counting import checked_sum

TRAITS = ("n", "decade", "source_file")
# 2 ** 14 registers: a relative standard deviation of 0.8 %, also after merging.
SKETCH_BITS = 14


def summarise(rows: DataFrame) -> DataFrame:
    """(n, decade, source_file, rows, total, keys): ``keys`` is a mergeable sketch of the distinct keys."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    return (valid_keyed_rows(rows).groupBy("n", decade, "source_file")
            .agg(F.count(F.lit(1)).alias("rows"), checked_sum(F.col("match_count"), "counts").alias("total"),
                 F.hll_sketch_agg("key", SKETCH_BITS).alias("keys")))


def add_rows(rows: DataFrame, folder: str) -> None:
    """Adds the summaries of new rows to ``folder``, which is made if needed. Add each row once."""
    summarise(rows).write.mode("append").parquet(folder)


def count_cube(spark: SparkSession, folder: str) -> DataFrame:
    """(n, decade, source_file, rows, total, keys_est) for all combinations of the three traits.

    A null trait means all of its values, so the row with three nulls covers everything.
    """
    return (spark.read.parquet(folder).cube(*TRAITS)
            .agg(F.sum("rows").alias("rows"), checked_sum(F.col("total"), "counts").alias("total"),
                 F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("keys_est")))
