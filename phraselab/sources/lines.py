"""Validation of raw tab-separated count lines: ``ngram<TAB>year<TAB>count[<TAB>...]``.

A line is split once into fields; every check is a column expression, so the parse is one
map-only pass. Each line lands in exactly one of two outputs: the typed rows or the
quarantine with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.functions.text import tokens, trim_ascii

REASONS = ("too_few_fields", "empty_ngram", "bad_year", "bad_count")


def _fields(line: Column) -> Column:
    """The line without one leading byte-order mark, split at every tab."""
    return F.split(F.regexp_replace(line, "^\ufeff", ""), "\t", -1)


def with_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ngram, year, cnt and reason (NULL for a valid line) to raw lines."""
    f = F.col("_f")
    year_txt = trim_ascii(F.get(f, 1))
    cnt_txt = trim_ascii(F.get(f, 2))
    year = F.when(year_txt.rlike(r"^[+-]?[0-9]+$"), year_txt.try_cast("int"))
    cnt = F.when(cnt_txt.rlike(r"^[0-9]+$"), cnt_txt.try_cast("bigint"))
    reason = (F.when(F.size(f) < 3, F.lit("too_few_fields"))
               .when(F.size(tokens(F.get(f, 0))) == 0, F.lit("empty_ngram"))
               .when(year.isNull(), F.lit("bad_year"))
               .when(cnt.isNull(), F.lit("bad_count")))
    return (lines.withColumn("_f", _fields(F.col(line_col)))
                 .withColumn("ngram", F.get(f, 0))
                 .withColumn("year", year)
                 .withColumn("cnt", cnt)
                 .withColumn("reason", reason)
                 .drop("_f"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, ngram, year, cnt) for every valid line; the n-gram is kept as is."""
    return (with_parse(lines).where(F.col("reason").isNull())
            .select("file", "line_no", "ngram", "year", "cnt"))


def quarantine_count_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, reason) for every rejected line, the line unchanged."""
    return (with_parse(lines).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def read_count_files(spark, paths, on_malformed: str = "error") -> DataFrame:
    """(ngram, year, match_count) from tab-separated count files on any filesystem.

    Fields after the third are ignored. A malformed line fails the read with its reason
    (``on_malformed='error'``) or is left out (``'drop'``); use
    :func:`quarantine_count_lines` on the raw lines to keep the rejects.
    """
    if on_malformed not in ("error", "drop"):
        raise ValueError("on_malformed must be 'error' or 'drop'")
    raw = spark.read.text(paths).select(F.col("value").alias("line"))
    parsed = with_parse(raw)
    if on_malformed == "drop":
        parsed = parsed.where(F.col("reason").isNull())
    else:
        # The check sits in an output column, so column pruning cannot drop it.
        parsed = parsed.withColumn("ngram", F.when(F.col("reason").isNull(), F.col("ngram"))
                                   .otherwise(F.raise_error(F.concat(
                                       F.lit("malformed count line ("), F.col("reason"),
                                       F.lit("): "), F.col("line")))))
    return parsed.select("ngram", "year", F.col("cnt").alias("match_count"))
