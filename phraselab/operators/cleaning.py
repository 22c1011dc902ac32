"""Row validation, key normalisation, stop-word filtering and the foreground split.

A count row is valid when its n-gram, year and count are present, the count is not
negative and the n-gram has at least one token. Its key is the tokens joined by single
spaces, so padding, tabs and doubled spaces do not split one n-gram into several.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from phraselab.functions.text import (
    DEFAULT_FOREGROUND_YEAR, DEFAULT_STOPWORDS, fold_case, has_stopword, key_from_tokens,
    ngram_class, tokens)

INVALID_REASONS = ("null_ngram", "empty_ngram", "null_year", "null_count", "negative_count")


def foreground_year(year: int = DEFAULT_FOREGROUND_YEAR) -> Column:
    """Foreground predicate for one year; a NULL year is background."""
    return F.coalesce(F.col("year") == F.lit(year), F.lit(False))


def with_tokens(df: DataFrame, col: str = "ngram", lower: bool = False) -> DataFrame:
    """Adds ``tokens``, the canonical ``key`` and the token count ``n_tokens``."""
    text = fold_case(F.col(col)) if lower else F.col(col)
    return (df.withColumn("tokens", tokens(text))
              .withColumn("key", key_from_tokens("tokens"))
              .withColumn("n_tokens", F.size("tokens")))


def invalid_reason(count_col: str = "match_count") -> Column:
    """The first failing check of a raw count row, NULL for a valid row.

    Expects ``tokens`` from :func:`with_tokens`.
    """
    return (F.when(F.col("ngram").isNull(), F.lit("null_ngram"))
             .when(F.size("tokens") == 0, F.lit("empty_ngram"))
             .when(F.col("year").isNull(), F.lit("null_year"))
             .when(F.col(count_col).isNull(), F.lit("null_count"))
             .when(F.col(count_col) < 0, F.lit("negative_count")))


def is_valid(count_col: str = "match_count") -> Column:
    """Row validity before tokenising: n-gram, year and count present, count not negative."""
    return (F.col("ngram").isNotNull() & F.col("year").isNotNull()
            & F.col(count_col).isNotNull() & (F.col(count_col) >= 0))


def valid_keyed_rows(rows: DataFrame, lower: bool = False,
                     count_col: str = "match_count") -> DataFrame:
    """Valid rows with ``tokens``, ``key`` and class ``n``; tokenless rows are dropped.

    The null and sign checks run before tokenising, so they reach the Parquet scan as
    pushed filters.
    """
    keyed = with_tokens(rows.where(is_valid(count_col)), lower=lower)
    return (keyed.where(F.col("n_tokens") > 0)
                 .withColumn("n", ngram_class("tokens")))


def drop_stopwords(df: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS,
                   tokens_col: str = "tokens") -> DataFrame:
    """Drops every row having a token equal to a stop word (whole token, case-sensitive)."""
    return df.where(~has_stopword(tokens_col, stopwords))


def clean_rows(rows: DataFrame, year: int = DEFAULT_FOREGROUND_YEAR) -> DataFrame:
    """Valid rows as a typed table: key, class, copied columns and the foreground flag."""
    return (valid_keyed_rows(rows)
            .select(F.col("key").alias("ngram"), "n", "year", "match_count", "volume_count",
                    "source_file", "loaded_at",
                    (F.col("year") == F.lit(year)).alias("is_fg")))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with the first reason they fail."""
    return (with_tokens(rows)
            .withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull())
            .drop("tokens", "key", "n_tokens"))


def split_corpus(rows: DataFrame, year: int = DEFAULT_FOREGROUND_YEAR) -> DataFrame:
    """Every valid row labelled foreground (its year is ``year``) or background."""
    return (valid_keyed_rows(rows)
            .select(F.col("key").alias("ngram"), "year", "match_count",
                    (F.col("year") == F.lit(year)).alias("is_fg")))


def filter_stopwords(rows: DataFrame, stopwords: Iterable[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Valid rows whose key holds no stop word; repeated rows stay repeated."""
    return (drop_stopwords(valid_keyed_rows(rows), stopwords)
            .select(F.col("key").alias("ngram"), "year", "match_count"))


def tokenize_ngrams(rows: DataFrame) -> DataFrame:
    """One row per distinct non-null raw n-gram with its tokens, key and token count."""
    distinct_raw = rows.select("ngram").where(F.col("ngram").isNotNull()).distinct()
    return (with_tokens(distinct_raw)
            .select("ngram", "tokens", "key", F.col("n_tokens").cast("int")))


def classify_ngrams(tagged_rows: DataFrame) -> DataFrame:
    """Each distinct key of the valid rows with its class and the tables it occurs in.

    Expects the ``source_table`` tag of :func:`phraselab.sources.tables.read_count_rows`.
    """
    keyed = valid_keyed_rows(tagged_rows)
    return (keyed.groupBy("key")
            .agg(F.max(F.col("source_table") == "unigram_rows").alias("in_unigram_rows"),
                 F.max(F.col("source_table") == "bigram_rows").alias("in_bigram_rows"))
            .select(F.col("key").alias("ngram"),
                    F.when(F.instr("key", " ") > 0, 2).otherwise(1).cast("int").alias("n"),
                    "in_unigram_rows", "in_bigram_rows"))
