"""Phrase scores straight from plain count files, left as text in a folder of the user's choice."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.plans.find import find_phrases
from phraselab.plans.staged import StagedRun, table_sizes
from phraselab.sources import fs, textio
from phraselab.sources.lines import with_parse

REJECTED = "_rejected"


def _file_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """(file, line) of text files; a missing path raises."""
    return spark.read.text([*paths]).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def score_count_files(spark: SparkSession, word_paths: Iterable[str], phrase_paths: Iterable[str],
                      out_dir: str) -> DataFrame:
    """Scores every phrase of tab-separated count files and returns the scores as read back.

    ``out_dir`` must not exist. It gets ten text shards, each sorted by phrase, and under
    ``_rejected`` the invalid lines with their file and reason, as Parquet. What a line counts as
    follows from its content, so a phrase in a word file is still a phrase. A missing input path
    fails before anything is written.
    """
    if fs.exists(spark, out_dir):
        raise FileExistsError(f"the output folder {out_dir} exists already")
    lines = with_parse(_file_lines(spark, [*word_paths, *phrase_paths]))
    rows = lines.where(F.col("reason").isNull()).select("ngram", "year", F.col("cnt").alias("match_count"))
    textio.write_scores(find_phrases(rows), out_dir)
    (lines.where(F.col("reason").isNotNull()).select("file", "line", "reason")
     .write.parquet(f"{out_dir}/{REJECTED}"))
    return textio.read_scores(spark, out_dir)


def run_count_files_staged(spark: SparkSession, word_paths: Iterable[str], phrase_paths: Iterable[str], counts_dir: str,
                           totals_dir: str, word_counts_dir: str, scores_dir: str) -> DataFrame:
    """Scores count files stage by stage into four folders and tells what each table holds.

    ``counts_dir`` gets the word and phrase counts, and under ``checked_lines`` the parsed lines with the
    invalid ones set aside with their file and reason; the other folders get the totals, the phrases' word
    counts and the scores, all as text. Nothing is written when one of the folders exists or an input path
    is missing. The run stops at the first stage that fails. Returns ``table_name, lines, fg, bg``.
    """
    folders = [f.rstrip("/") for f in (counts_dir, totals_dir, word_counts_dir, scores_dir)]
    if len(set(folders)) < len(folders):
        raise ValueError("the four output folders must differ")
    for folder in folders:
        if fs.exists(spark, folder):
            raise FileExistsError(f"the output folder {folder} exists already")
    lines = _file_lines(spark, [*word_paths, *phrase_paths]).withColumn("line_no", F.lit(None).cast("bigint"))
    run = StagedRun(spark, folders[0], folders=dict(zip(("totals", "word_counts", "scores"), folders[1:])))
    run.run(lines)
    return table_sizes(run)
