"""Analysis jobs built on the phrase finder's counts and scores.

Every job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.functions.scoring import phraseness as phraseness_expr
from phraselab.functions.scoring import pointwise_kl, smoothed
from phraselab.functions.text import DEFAULT_STOPWORDS, first_word, second_word
from phraselab.operators import approximate, quality, ranking, timeseries
from phraselab.operators.cleaning import drop_stopwords, foreground_year, valid_keyed_rows
from phraselab.operators.counting import (bigram_counts, fold_counts, ngram_counts,
                                          unigram_counts)
from phraselab.operators.joins import lookup_join
from phraselab.operators.scoring import phrase_features
from phraselab.plans.find import (CountedCorpus, count_corpus, counted, find_phrases,
                                  scores_of)
from phraselab.session import new_run_dir, reliable_checkpoint
from phraselab.sources import textio
from phraselab.sources.tables import read_count_rows, read_table

# Stop lists up to this many words are applied as a literal set inside the row filter;
# longer lists are applied as an anti-join on the keys' tokens.
MAX_LITERAL_STOPWORDS = 100_000


def _corpus(spark: SparkSession, data_dir: str) -> CountedCorpus:
    return count_corpus(read_count_rows(spark, data_dir))


def find_phrases_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with every key lower-cased before the stop-word test and the grouping."""
    return find_phrases(read_count_rows(spark, data_dir), lower=True)


def stoplist_words(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """The distinct words of one named list of the stop-list table."""
    return (read_table(spark, data_dir, "stoplists")
            .where(F.col("list_name") == list_name).select("word").distinct())


def find_phrases_custom_stoplist(spark: SparkSession, data_dir: str,
                                 list_name: str = "extended") -> DataFrame:
    """Scores with the stop words of a named list from the stop-list table."""
    words_df = stoplist_words(spark, data_dir, list_name)
    n_words = words_df.count()
    if n_words == 0:
        known = read_table(spark, data_dir, "stoplists").where(F.col("list_name") == list_name)
        if known.limit(1).count() == 0:
            raise ValueError(f"unknown stop-word list: {list_name!r}")
    rows = read_count_rows(spark, data_dir)
    if n_words <= MAX_LITERAL_STOPWORDS:
        words = [r.word for r in words_df.collect()]
        return find_phrases(rows, stopwords=words)
    # A very long list: count every key, then drop keys with a listed token by anti-join.
    keyed = valid_keyed_rows(rows)
    counts = fold_counts(keyed.select("key", "year", "match_count"), foreground_year())
    tokens = counts.select("ngram", F.explode(F.split("ngram", " ")).alias("word"))
    hit = tokens.join(words_df, "word", "left_semi").select("ngram").distinct()
    kept = counts.join(hit, "ngram", "left_anti")
    return scores_of(counted(kept))


def missing_words(counts: DataFrame, v1: int, v2: int) -> DataFrame:
    """(phrase, missing, fg, bg) for phrases whose first and/or second word has no count."""
    phrases = (bigram_counts(counts)
               .select(F.col("ngram").alias("phrase"), "fg", "bg",
                       first_word("ngram").alias("_x"), second_word("ngram").alias("_y")))
    words = unigram_counts(counts).select("ngram")
    with_x = lookup_join(phrases, "_x", words.select(F.col("ngram").alias("_xw")), "_xw",
                         right_rows=v1, left_rows=v2)
    with_y = lookup_join(with_x, "_y", words.select(F.col("ngram").alias("_yw")), "_yw",
                         right_rows=v1, left_rows=v2)
    mx, my = F.col("_xw").isNull(), F.col("_yw").isNull()
    missing = (F.when(mx & my, F.lit("both")).when(mx, F.lit("x")).when(my, F.lit("y")))
    return (with_y.select("phrase", missing.alias("missing"), "fg", "bg")
            .where(F.col("missing").isNotNull()))


def missing_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases with a word that has no word count at all."""
    c = _corpus(spark, data_dir)
    return missing_words(c.counts, c.v1, c.v2)


def find_phrases_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores as the phrase finder gives them, but fails when any phrase word lacks a count."""
    c = _corpus(spark, data_dir)
    first = missing_words(c.counts, c.v1, c.v2).select("phrase", "missing").limit(1).collect()
    if first:
        raise ValueError(f"phrase {first[0].phrase!r} has no count for word role "
                         f"{first[0].missing!r}; refusing to score missing words as zero")
    return scores_of(c)


def informative_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, fg, bg, informativeness) of every word: how typical it is of the foreground."""
    c = _corpus(spark, data_dir)
    t = {k: F.lit(v).cast("bigint") for k, v in c.totals.items()}
    p_fg = smoothed(F.col("fg"), t["c1"], t["v1"], "the foreground word model")
    p_bg = smoothed(F.col("bg"), t["b1"], t["v1"], "the background word model")
    return (unigram_counts(c.counts)
            .select(F.col("ngram").alias("word"), "fg", "bg",
                    pointwise_kl(p_fg, p_bg).alias("informativeness")))


def collocations_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phrase, total, phraseness): fixed word combinations over all years together."""
    c = _corpus(spark, data_dir)
    t = c.totals
    t1 = F.lit(t["c1"] + t["b1"]).cast("bigint")
    t2 = F.lit(t["c2"] + t["b2"]).cast("bigint")
    f = phrase_features(c.counts, c.v1, c.v2)
    p_xy = smoothed(F.col("xy_fg") + F.col("xy_bg"), t2, F.lit(t["v2"]).cast("bigint"), "the phrase model")
    p_x = smoothed(F.col("x_fg") + F.col("x_bg"), t1, F.lit(t["v1"]).cast("bigint"), "the word model")
    p_y = smoothed(F.col("y_fg") + F.col("y_bg"), t1, F.lit(t["v1"]).cast("bigint"), "the word model")
    return f.select("phrase", (F.col("xy_fg") + F.col("xy_bg")).alias("total"),
                    phraseness_expr(p_xy, p_x, p_y).alias("phraseness"))


def most_frequent_word(counts: DataFrame) -> str | None:
    """The surviving word with the most occurrences (fg + bg), ties by code point."""
    top = (unigram_counts(counts)
           .orderBy((F.col("fg") + F.col("bg")).desc(), F.col("ngram").asc()).limit(1).collect())
    return top[0].ngram if top else None


def word_collocations(spark: SparkSession, data_dir: str, word: str | None = None) -> DataFrame:
    """(phrase, role, score, phraseness, informativeness) of the phrases containing ``word``
    as first ('x') or second ('y') word; by default the corpus's most frequent word."""
    corpus = _corpus(spark, data_dir)
    if word is None:
        word = most_frequent_word(corpus.counts) or ""
    scores = scores_of(corpus)
    cols = ["phrase", "score", "phraseness", "informativeness"]
    xs = scores.where(first_word("phrase") == F.lit(word)).select(
        "phrase", F.lit("x").alias("role"), *cols[1:])
    ys = scores.where(second_word("phrase") == F.lit(word)).select(
        "phrase", F.lit("y").alias("role"), *cols[1:])
    return xs.unionByName(ys)


def best_phrase_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word that starts a scored phrase: its best phrase and its phrase count."""
    scores = scores_of(_corpus(spark, data_dir))
    best = (scores.groupBy(first_word("phrase").alias("word"))
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("phrase").alias("p")))
                 .alias("b"), F.count(F.lit(1)).alias("phrases")))
    return best.select("word", F.col("b.p").alias("phrase"), (-F.col("b.neg")).alias("score"),
                       "phrases")


def rank_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phrase with its rank by score, by phraseness and by informativeness."""
    scores = reliable_checkpoint(scores_of(_corpus(spark, data_dir)))
    by_score = ranking.rank_by(scores, "phrase", "score", "score_rank")
    by_phr = ranking.rank_by(scores, "phrase", "phraseness", "phraseness_rank")
    by_inf = ranking.rank_by(scores, "phrase", "informativeness", "informativeness_rank")
    return (scores.select("phrase", "score").join(by_score, "phrase").join(by_phr, "phrase")
            .join(by_inf, "phrase"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase scores by sign and decimal order of magnitude: count, minimum, maximum."""
    scores = scores_of(_corpus(spark, data_dir))
    s = F.col("score")
    sign = F.when(s > 0, 1).when(s < 0, -1).otherwise(0).cast("int")
    mag = F.when(s != 0, F.floor(F.log10(F.abs(s)))).cast("int")
    return (scores.groupBy(sign.alias("sign"), mag.alias("magnitude"))
            .agg(F.count(F.lit(1)).alias("phrases"), F.min(s).alias("min_score"),
                 F.max(s).alias("max_score")))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quantiles (rank error under 0.1 % of the phrases)."""
    return approximate.approx_quantiles(scores_of(_corpus(spark, data_dir)))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and phrases after cleaning, estimated within 2 % in one pass."""
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, data_dir)))
    return approximate.approx_vocabulary_sizes(keyed)


def approx_heavy_hitter_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys above 0.1 % of all occurrences, from bounded per-task summaries."""
    keyed = valid_keyed_rows(read_count_rows(spark, data_dir))
    return approximate.approx_heavy_hitters(keyed)


def sampled_phrase_scores(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """Phrase scores estimated from a Bernoulli sample of the count rows.

    Kept rows count 1/fraction times, so the counts are unbiased estimates and the totals
    keep their scale; phrases that miss the sample are absent.
    """
    rows = approximate.sample_rows(read_count_rows(spark, data_dir), fraction, seed)
    return find_phrases(rows).withColumn("fraction", F.lit(float(fraction)))


def canonical_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that several raw spellings collapse into once whitespace is normalised."""
    return quality.key_collisions(read_count_rows(spark, data_dir))


def case_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of keys that differ only in letter case, with combined counts."""
    return quality.case_variants(ngram_counts(read_count_rows(spark, data_dir)))


def stopword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys and occurrences each default stop word removes."""
    return quality.stopword_impact(read_count_rows(spark, data_dir), DEFAULT_STOPWORDS)


def count_row_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and source file: invalid rows by reason, repeated rows and late rows."""
    return quality.quality_report(read_count_rows(spark, data_dir, tag=True))


def dedupe_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the phrase count table with their number of copies."""
    return quality.dedupe_rows(read_table(spark, data_dir, "bigram_rows"))


def vocabulary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and class: distinct keys, occurrences and valid rows."""
    return timeseries.vocabulary_by_year(valid_keyed_rows(read_count_rows(spark, data_dir)))


def ngram_relative_frequency_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly share of every key among its class, without writing it."""
    return timeseries.relative_frequency(valid_keyed_rows(read_count_rows(spark, data_dir)))


def ngram_relative_frequency(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Yearly share of every key among its class, written partitioned by n and year."""
    out = out_dir or new_run_dir(spark, "relative-frequency")
    textio.write_partitioned(ngram_relative_frequency_frame(spark, data_dir), out,
                             ["n", "year"], "ngram")
    back = spark.read.schema("ngram string, cnt bigint, share double, n int, year int").parquet(out)
    return back.select("ngram", "year", "n", "cnt", "share")


def phrase_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year with a positive count for every key, and the number of years."""
    return timeseries.first_and_last_year(valid_keyed_rows(read_count_rows(spark, data_dir)))


def phrase_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phrase's year of largest share among all phrase occurrences."""
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, data_dir)))
    return timeseries.peak_year(keyed.where(F.col("n") == 2))



def phrase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising and fading phrases: the yearly trend of each phrase's share of occurrences."""
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, data_dir)))
    return timeseries.share_trend(keyed.where(F.col("n") == 2))


def phrase_file_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phrase: source files carrying it and the share of its largest file, to spot
    phrases that one file alone makes frequent."""
    keyed = drop_stopwords(valid_keyed_rows(read_count_rows(spark, data_dir)))
    return quality.file_spread(keyed.where(F.col("n") == 2))
