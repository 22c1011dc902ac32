"""Turns raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before kept, with a column that numbers their rows. ``run`` writes every stage's result to the
shared folder named by ``spark.checkpoint.dir`` and reads it again, so a lost executor costs part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.llm import decontaminate, language_id, line_quality, ngram_join, subword
from phraselab.session import materialize
from phraselab.sources.tables import read_table

MIN_QUALITY = 0.3
# Good documents of SURE_LETTERS letters had 0.63 or more; Russian, Chinese, Greek, Polish and Finnish had 0.12 or less.
MIN_COSINE = 0.15
SURE_LETTERS = 150
MIN_ITEM = 5
MAX_BROADCAST = 1 << 20
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number per row, by which stages decide; ids may be null or repeated."""
    if ROW in docs.columns:
        return docs
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with their row numbers as ids."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _few(rows: DataFrame, name: str) -> DataFrame:
    """Stores rows; up to ``MAX_BROADCAST`` are broadcast, so that the texts joined to them need no shuffle."""
    rows = materialize(rows, name)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST else rows


def _kept(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row numbers are not among the ids of ``rejected``."""
    return docs.join(_few(rejected.select(F.col("doc_id").alias(ROW)), "rejected"), ROW, "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose lines look bad; learns from the labels table."""
    docs = _numbered(docs)
    model = line_quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return _kept(docs, line_quality.score_quality(_by_row(docs), model).where(F.col("score") < MIN_QUALITY))


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and those far from every language that the table has labels of.

    Few letters say little: the least cosine grows with them up to ``SURE_LETTERS``. A language close to
    a known one, such as Dutch to German, is not told from it.
    """
    docs = _numbered(docs)
    found = language_id.identify_language(_by_row(docs), language_id.learn_prototypes(docs))
    far = _few(found.where((F.col("lang_pred") == "und") | (F.col("score") < MIN_COSINE))
               .withColumnRenamed("doc_id", ROW).drop("lang_pred"), "far")
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    least = MIN_COSINE * F.least(F.lit(1.0), letters / SURE_LETTERS)
    return _kept(docs, docs.select(ROW, "text").join(far, ROW)
                 .where((F.col("score") == 0) | (F.col("score") < least)).select(F.col(ROW).alias("doc_id")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first row of each group with a similarity of 0.8 or more in five-word shingles."""
    docs = _numbered(docs)
    groups = ngram_join.ngram_jaccard_components(_by_row(docs), width=5, percent=80)
    return _kept(docs, groups.where("component_id <> doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that share ten or more consecutive words with a benchmark text or hold a shorter one whole.

    Benchmark texts of fewer than ``MIN_ITEM`` words are left out: ordinary documents hold them by chance.
    """
    docs = _numbered(docs)
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"), F.lit(0))
    items = read_table(spark, data_dir, "benchmark").where(F.size(words) >= MIN_ITEM)
    return _kept(docs, decontaminate.benchmark_overlap(_by_row(docs), items, 10).where(F.size("spans") > 0))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of the documents that are left: ``doc_id, text, token_ids``.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword.encode_documents(docs, subword.Pieces.load(model))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
