"""Jobs that save stage tables as text and load them back.

Each job writes below a fresh folder of the shared checkpoint root (see
:func:`phraselab.session.new_run_dir`) unless an output folder is given, and returns what
it reads back, so the result shows exactly what a later stage would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.functions.text import first_word, second_word
from phraselab.operators import cleaning, counting, scoring
from phraselab.plans.find import count_corpus, scores_of
from phraselab.plans.staged import run_staged
from phraselab.session import new_run_dir
from phraselab.sources import textio
from phraselab.sources.lines import parse_count_lines as parse_lines
from phraselab.sources.lines import quarantine_count_lines as reject_lines
from phraselab.sources.tables import read_count_lines, read_count_rows


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_run_dir(spark, name)


def aggregate_unigram_counts_saved(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Word counts written as ``Bx=<bg>,Cx=<fg>`` lines under ``unigram_processed/``,
    returned as read back: (ngram, fg, bg)."""
    out = _out(spark, out_dir, "unigram-counts")
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    path = f"{out}/{textio.UNIGRAM_DIR}"
    textio.write_sorted_text(textio.count_lines(counts.where(F.col("n") == 1)), "ngram", path,
                             int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return textio.read_counts(spark, path).select("ngram", "fg", "bg")


def aggregate_bigram_counts_saved(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Phrase counts written as ``Bxy=<bg>,Cxy=<fg>`` lines under ``bigram_processed/``,
    returned as read back: (ngram, fg, bg)."""
    out = _out(spark, out_dir, "bigram-counts")
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    path = f"{out}/{textio.BIGRAM_DIR}"
    textio.write_sorted_text(textio.count_lines(counts.where(F.col("n") == 2)), "ngram", path,
                             int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return textio.read_counts(spark, path).select("ngram", "fg", "bg")


def export_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both count tables saved as tagged lines; (ngram, n, line) as read back."""
    out = _out(spark, out_dir, "export-counts")
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    textio.write_counts(counts, out)
    lines = spark.read.text([f"{out}/{textio.UNIGRAM_DIR}", f"{out}/{textio.BIGRAM_DIR}"])
    return lines.select(
        F.substring_index("value", "\t", 1).alias("ngram"),
        F.when(F.col("value").contains("\tBxy="), 2).otherwise(1).cast("int").alias("n"),
        F.col("value").alias("line"))


def import_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves both count tables as text, then loads typed (ngram, n, fg, bg) rows back."""
    out = _out(spark, out_dir, "import-counts")
    textio.write_counts(counting.ngram_counts(read_count_rows(spark, data_dir)), out)
    return textio.read_counts(spark, [f"{out}/{textio.UNIGRAM_DIR}", f"{out}/{textio.BIGRAM_DIR}"])


def totals_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the six corpus totals in one file and loads them back as one typed row."""
    out = _out(spark, out_dir, "totals")
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    textio.write_totals(counting.corpus_totals(counts), f"{out}/totals")
    return textio.read_totals(spark, f"{out}/totals")


def phrase_word_counts_saved(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Phrase word counts written as role-tagged text; (phrase, role, word, fg, bg) as read
    back, the word recovered from the phrase and role."""
    out = _out(spark, out_dir, "word-counts")
    corpus = count_corpus(read_count_rows(spark, data_dir))
    textio.write_word_counts(scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2),
                             f"{out}/word_counts")
    back = textio.read_word_counts(spark, f"{out}/word_counts")
    word = F.when(F.col("role") == "x", first_word("phrase")).otherwise(second_word("phrase"))
    return back.select("phrase", "role", word.alias("word"), "fg", "bg")


def word_counts_roundtrip(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Saves phrase word counts as role-tagged text and loads (phrase, role, fg, bg) back."""
    out = _out(spark, out_dir, "word-counts")
    corpus = count_corpus(read_count_rows(spark, data_dir))
    textio.write_word_counts(scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2),
                             f"{out}/word_counts")
    return textio.read_word_counts(spark, f"{out}/word_counts")


def export_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores saved as ten key-sorted, headerless TSV shards; (phrase, line) as read back."""
    out = _out(spark, out_dir, "scores")
    scores = scores_of(count_corpus(read_count_rows(spark, data_dir)))
    textio.write_scores(scores, f"{out}/scores")
    return textio.read_score_lines(spark, f"{out}/scores")


def clean_ngram_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid rows written as a table partitioned by n and year, invalid rows unchanged to a
    quarantine table with their reason; returns the clean table as read back."""
    out = _out(spark, out_dir, "clean-rows")
    rows = read_count_rows(spark, data_dir, tag=True)
    clean = cleaning.clean_rows(rows)
    textio.write_partitioned(clean, f"{out}/clean", ["n", "year"], "ngram")
    (cleaning.quarantine_rows(rows).write.mode("errorifexists").parquet(f"{out}/quarantine"))
    schema = ("ngram string, match_count bigint, volume_count bigint, source_file string, "
              "loaded_at timestamp, is_fg boolean, n int, year int")
    back = spark.read.schema(schema).parquet(f"{out}/clean")
    return back.select("ngram", "n", "year", "match_count", "volume_count", "source_file",
                       "loaded_at", "is_fg")


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (file, line_no, ngram, year, cnt) rows of every valid raw count line."""
    return parse_lines(read_count_lines(spark, data_dir))


def quarantine_count_lines(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every rejected raw count line with its first failing check, written to a quarantine
    folder and returned as read back."""
    out = _out(spark, out_dir, "line-quarantine")
    reject_lines(read_count_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def find_phrases_staged(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Raw count lines to scores, file to file, with every stage output kept on disk."""
    out = _out(spark, out_dir, "staged")
    scores = run_staged(spark, read_count_lines(spark, data_dir), out)
    return scores


def resume_staged_run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Resumes a staged run left in ``out_dir``: committed stages are reused untouched,
    missing or incomplete ones are redone in order."""
    return run_staged(spark, read_count_lines(spark, data_dir), out_dir, resume=True)
