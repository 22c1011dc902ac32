"""Readers for the Parquet tables the jobs start from.

Every reader takes the folder that holds the tables; nothing here names a fixed location.
Column selection happens in the callers, so Catalyst prunes the Parquet scan to the
columns a job really reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

UNIGRAM_ROWS = "unigram_rows"
BIGRAM_ROWS = "bigram_rows"
ROW_COLUMNS = ("ngram", "year", "match_count", "volume_count", "source_file", "loaded_at")


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan over all cores when it has fewer input partitions than cores.

    A few large documents stored in one row group scan in one task, and tokenising them
    would leave most cores idle. A large table has far more splits than cores and is
    returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Text that one task cuts into words. Their counts take some thirty times that in memory.
TASK_TEXT_BYTES = 16 << 20


def text_tasks(documents: DataFrame, task_bytes: int = TASK_TEXT_BYTES) -> int:
    """How many tasks share the texts, so that none gets more than about ``task_bytes``."""
    size = documents.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(documents.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))


def spread_texts(documents: DataFrame) -> DataFrame:
    """Deals documents over :func:`text_tasks` tasks, unless their scan has as many already.

    Text is stored compressed, and one split of a scan can hold hundreds of megabytes of it.
    """
    tasks = text_tasks(documents)
    return documents.repartition(tasks) if documents.rdd.getNumPartitions() < tasks else documents


def read_count_rows(spark: SparkSession, data_dir: str, tag: bool = False) -> DataFrame:
    """Word and phrase count rows of both tables as one bag of rows.

    A row's class follows its content later, not the table it came from. With ``tag``
    a ``source_table`` column names the table of each row.
    """
    parts = []
    for name in (UNIGRAM_ROWS, BIGRAM_ROWS):
        df = read_table(spark, data_dir, name).select(*ROW_COLUMNS)
        if tag:
            df = df.withColumn("source_table", F.lit(name))
        parts.append(df)
    return parts[0].unionByName(parts[1])


def read_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw count-file lines table: (file, line_no, line)."""
    return read_table(spark, data_dir, "count_lines")
