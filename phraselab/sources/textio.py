"""Tagged text layouts for saving and restoring the stage tables of the phrase finder.

Layouts (a tab separates the key from the payload; background comes first):

* counts:       ``ngram<TAB>Bx=<bg>,Cx=<fg>`` for words, ``Bxy=``/``Cxy=`` for phrases
* totals:       ``name<TAB>value``, six lines in one file
* word counts:  ``phrase<TAB>Bx=<bg>,Cx=<fg>`` for the first word, ``By=``/``Cy=`` for the second
* scores:       ``phrase<TAB>score<TAB>phraseness<TAB>informativeness``

Every writer refuses to overwrite an existing folder. Sharded outputs are hash
partitioned on the key and sorted within each shard, so a reader can merge shards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.operators.counting import TOTAL_FILE_NAMES, TOTAL_NAMES

UNIGRAM_DIR = "unigram_processed"
BIGRAM_DIR = "bigram_processed"
SCORE_SHARDS = 10

_COUNT_LINE = r"^([^\t]*)\t(Bx|Bxy)=(-?[0-9]+),(Cx|Cxy)=(-?[0-9]+)$"
_WORD_LINE = r"^([^\t]*)\t(Bx|By)=(-?[0-9]+),(Cx|Cy)=(-?[0-9]+)$"


def _shards(spark: SparkSession, shards: int | None) -> int:
    return shards or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def shard_sorted(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``shards`` hash partitions on ``key``, each sorted by ``key``: every key lands in
    exactly one shard and a reader can merge the shards in key order."""
    return df.repartition(shards, key).sortWithinPartitions(key)


def write_sorted_text(lines: DataFrame, key: str, path: str, shards: int) -> None:
    """Writes the ``line`` column as text: ``shards`` hash shards, each sorted by ``key``."""
    shard_sorted(lines, key, shards).select("line").write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], within: str) -> None:
    """Writes a Parquet table partitioned by ``by`` without a small-file explosion.

    Range partitioning on (``by``, ``within``) gives each task a contiguous slice of
    partition folders, so it writes few files, while a large folder (one hot year) is
    still split across several tasks by ``within``.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.repartitionByRange(n, *by, within)
       .write.mode("errorifexists").partitionBy(*by).parquet(path))


def count_lines(counts: DataFrame) -> DataFrame:
    """(ngram, n, line) in the tagged count layout."""
    tag = F.when(F.col("n") == 1, F.lit("x")).otherwise(F.lit("xy"))
    line = F.concat(F.col("ngram"), F.lit("\tB"), tag, F.lit("="), F.col("bg").cast("string"),
                    F.lit(",C"), tag, F.lit("="), F.col("fg").cast("string"))
    return counts.select("ngram", "n", line.alias("line"))


def write_counts(counts: DataFrame, out_dir: str, shards: int | None = None) -> None:
    """Words under ``unigram_processed/`` and phrases under ``bigram_processed/``.

    The count lines are persisted for the two writes, so the counts are computed once
    (a lost block is recomputed from the lineage).
    """
    n = _shards(counts.sparkSession, shards)
    lines = count_lines(counts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sorted_text(lines.where(F.col("n") == 1), "ngram", f"{out_dir}/{UNIGRAM_DIR}", n)
        write_sorted_text(lines.where(F.col("n") == 2), "ngram", f"{out_dir}/{BIGRAM_DIR}", n)
    finally:
        lines.unpersist()


def parse_count_text(lines: DataFrame, col: str = "value") -> DataFrame:
    """(ngram, n, fg, bg) from tagged count lines; a line off the layout raises."""
    v = F.col(col)
    ok = v.rlike(_COUNT_LINE) & (
        ((F.regexp_extract(v, _COUNT_LINE, 2) == "Bx") & (F.regexp_extract(v, _COUNT_LINE, 4) == "Cx"))
        | ((F.regexp_extract(v, _COUNT_LINE, 2) == "Bxy") & (F.regexp_extract(v, _COUNT_LINE, 4) == "Cxy")))
    checked = F.when(ok, v).otherwise(
        F.raise_error(F.concat(F.lit("malformed count line: "), v)))
    return (lines.select(checked.alias("_l"))
            .select(F.regexp_extract("_l", _COUNT_LINE, 1).alias("ngram"),
                    F.when(F.regexp_extract("_l", _COUNT_LINE, 2) == "Bx", 1).otherwise(2)
                    .cast("int").alias("n"),
                    F.regexp_extract("_l", _COUNT_LINE, 5).cast("bigint").alias("fg"),
                    F.regexp_extract("_l", _COUNT_LINE, 3).cast("bigint").alias("bg")))


def read_counts(spark: SparkSession, paths) -> DataFrame:
    """Count tables saved by :func:`write_counts` (one or several folders)."""
    return parse_count_text(spark.read.text(paths))


def write_totals(totals: DataFrame, out_dir: str) -> None:
    """The one-row totals as six ``name<TAB>value`` lines in exactly one file."""
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"),
                 F.concat(F.lit(TOTAL_FILE_NAMES[n] + "\t"), F.col(n).cast("string")).alias("line"))
        for i, n in enumerate(TOTAL_NAMES)])).alias("r")).select("r.pos", "r.line")
    (stacked.coalesce(1).sortWithinPartitions("pos").select("line")
            .write.mode("errorifexists").text(out_dir))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row (v1, c1, b1, v2, c2, b2) from a totals file; a missing file or name raises."""
    kv = (spark.read.text(path)
          .select(F.split("value", "\t").alias("f"))
          .select(F.get("f", 0).alias("name"), F.get("f", 1).alias("value")))
    aggs = []
    for n in TOTAL_NAMES:
        v = F.max(F.when(F.col("name") == TOTAL_FILE_NAMES[n], F.col("value")))
        aggs.append(F.coalesce(v, F.raise_error(F.lit(f"totals file lacks {TOTAL_FILE_NAMES[n]}")))
                    .cast("bigint").alias(n))
    return kv.agg(*aggs)


def word_count_lines(word_counts: DataFrame) -> DataFrame:
    """(phrase, role, line) in the role-tagged word-count layout."""
    r = F.col("role")
    line = F.concat(F.col("phrase"), F.lit("\tB"), r, F.lit("="), F.col("bg").cast("string"),
                    F.lit(",C"), r, F.lit("="), F.col("fg").cast("string"))
    return word_counts.select("phrase", "role", line.alias("line"))


def write_word_counts(word_counts: DataFrame, path: str, shards: int | None = None) -> None:
    """Phrase word counts as role-tagged text shards, each sorted by phrase."""
    n = _shards(word_counts.sparkSession, shards)
    write_sorted_text(word_count_lines(word_counts), "phrase", path, n)


def parse_word_count_text(lines: DataFrame, col: str = "value") -> DataFrame:
    """(phrase, role, fg, bg) from role-tagged lines; a line off the layout raises."""
    v = F.col(col)
    b = F.regexp_extract(v, _WORD_LINE, 2)
    c = F.regexp_extract(v, _WORD_LINE, 4)
    ok = v.rlike(_WORD_LINE) & (F.substring(b, 2, 1) == F.substring(c, 2, 1))
    checked = F.when(ok, v).otherwise(
        F.raise_error(F.concat(F.lit("malformed word-count line: "), v)))
    return (lines.select(checked.alias("_l"))
            .select(F.regexp_extract("_l", _WORD_LINE, 1).alias("phrase"),
                    F.substring(F.regexp_extract("_l", _WORD_LINE, 2), 2, 1).alias("role"),
                    F.regexp_extract("_l", _WORD_LINE, 5).cast("bigint").alias("fg"),
                    F.regexp_extract("_l", _WORD_LINE, 3).cast("bigint").alias("bg")))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Role-tagged word counts back from text: (phrase, role, fg, bg)."""
    return parse_word_count_text(spark.read.text(path))


def score_lines(scores: DataFrame) -> DataFrame:
    """(phrase, line): phrase and the three scores joined by tabs.

    Doubles are written as the JVM prints them: the shortest form that reads back to the
    same value, plain between 0.001 and 10^7 and with an exponent ('1.0E-4') outside.
    """
    line = F.concat_ws("\t", F.col("phrase"), F.col("score").cast("string"),
                       F.col("phraseness").cast("string"),
                       F.col("informativeness").cast("string"))
    return scores.select("phrase", line.alias("line"))


def write_scores(scores: DataFrame, path: str, shards: int = SCORE_SHARDS) -> None:
    """Ten headerless, tab-separated shards, each sorted by phrase."""
    write_sorted_text(score_lines(scores), "phrase", path, shards)


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """(phrase, line) back from a scores folder."""
    return spark.read.text(path).select(
        F.substring_index("value", "\t", 1).alias("phrase"), F.col("value").alias("line"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """(phrase, score, phraseness, informativeness) back from a scores folder."""
    f = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        F.get(f, 0).alias("phrase"), F.get(f, 1).cast("double").alias("score"),
        F.get(f, 2).cast("double").alias("phraseness"),
        F.get(f, 3).cast("double").alias("informativeness"))
