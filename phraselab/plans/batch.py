"""Table-level jobs over the word and phrase count tables.

Each job takes a session and the folder holding the tables, reads ``unigram_rows`` and
``bigram_rows`` (and other tables where named) and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phraselab.operators import cleaning, counting, scoring
from phraselab.plans.find import count_corpus, find_phrases, top_k
from phraselab.sources.tables import read_count_rows


def aggregate_unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreground and background count per word after cleaning and stop-word removal."""
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    return counting.unigram_counts(counts)


def aggregate_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreground and background count per phrase after cleaning and stop-word removal."""
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    return counting.bigram_counts(counts)


def union_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and phrase counts in one table, each row marked with its class n."""
    return counting.ngram_counts(read_count_rows(spark, data_dir))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six corpus totals: vocabulary sizes and foreground/background totals per class."""
    return counting.corpus_totals(counting.ngram_counts(read_count_rows(spark, data_dir)))


def clean_ngram_rows_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows as a typed table, without writing it."""
    return cleaning.clean_rows(read_count_rows(spark, data_dir))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid count row labelled foreground (1960) or background."""
    return cleaning.split_corpus(read_count_rows(spark, data_dir))


def filter_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid count rows whose n-gram holds no default stop word."""
    return cleaning.filter_stopwords(read_count_rows(spark, data_dir))


def tokenize_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw n-gram with its whitespace tokens, canonical key and token count."""
    return cleaning.tokenize_ngrams(read_count_rows(spark, data_dir))


def classify_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned key classed by content, with the tables it occurs in."""
    return cleaning.classify_ngrams(read_count_rows(spark, data_dir, tag=True))


def explode_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per phrase and role with its first ('x') or second ('y') word."""
    counts = counting.ngram_counts(read_count_rows(spark, data_dir))
    return scoring.explode_phrase_words(counts)


def phrase_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phrase word's foreground and background counts, by role."""
    corpus = count_corpus(read_count_rows(spark, data_dir))
    return scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2)


def pivot_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phrase's two word-count rows folded into one wide row."""
    corpus = count_corpus(read_count_rows(spark, data_dir))
    return scoring.pivot_word_counts(
        scoring.phrase_word_counts(corpus.counts, corpus.v1, corpus.v2))


def phrase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six counts scoring needs, per phrase."""
    corpus = count_corpus(read_count_rows(spark, data_dir))
    return scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)


def phrase_features_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six counts per phrase with the six corpus totals on every row."""
    corpus = count_corpus(read_count_rows(spark, data_dir))
    feats = scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)
    return scoring.with_totals(feats, corpus.totals)


def smoothed_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four add-one smoothed probabilities of each phrase and its words."""
    corpus = count_corpus(read_count_rows(spark, data_dir))
    feats = scoring.phrase_features(corpus.counts, corpus.v1, corpus.v2)
    return scoring.smoothed_probabilities(feats, corpus.totals)


def find_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every phrase: 1960 foreground against all other years."""
    return find_phrases(read_count_rows(spark, data_dir))


def top_phrases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` phrases that best characterise the 1960 foreground."""
    return top_k(find_phrases(read_count_rows(spark, data_dir)), k)
