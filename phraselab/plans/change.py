"""Jobs on how words and phrases change: over the years, in spelling, and between scanners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phraselab.operators import change_years, cube, sessions, vocabulary
from phraselab.session import new_run_dir
from phraselab.sources.tables import BIGRAM_ROWS, UNIGRAM_ROWS, read_count_rows, read_table


def vocabulary_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each two decades share, and how many came up or vanished between them."""
    return vocabulary.turnover(read_count_rows(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that are probably variant or misread spellings of a more frequent word."""
    return vocabulary.spelling_variants(read_count_rows(spark, data_dir))


def phrase_change_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which a phrase's use changed lastingly or spiked."""
    return change_years.phrase_change_years(read_count_rows(spark, data_dir))


def overlapping_scanner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times when two scanners worked at once, with the number of counts that both sent."""
    return sessions.overlapping_sessions(read_table(spark, data_dir, "count_deltas"))


def corpus_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with subtotals by class, decade and count file; the phrase rows are added to those of the words."""
    folder = new_run_dir(spark, "count-summaries")
    for table in (UNIGRAM_ROWS, BIGRAM_ROWS):
        cube.add_rows(read_table(spark, data_dir, table), folder)
    return cube.count_cube(spark, folder)
