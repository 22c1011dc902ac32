"""Corpus jobs of (session, folder): each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from phraselab.llm import (decontaminate, embedding_dedup, hard_negatives, language_id, license_scan, line_quality,
                           nearest, ngram_join, sharding, spelling, subword, token_counts)
from phraselab.llm.chat_format import format_conversations, linear_trees, masked_text, parsed_turns
from phraselab.sources.tables import read_table, spread


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table, spread over the cores when it comes in few parts."""
    return spread(read_table(spark, data_dir, "documents"))


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents with their coverage and word range."""
    return license_scan.find_licenses(documents(spark, data_dir))


def context_limits(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token totals of the documents for every context limit.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.context_limit_table(token_counts.token_length_histogram(documents(spark, data_dir), path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``.

    Fold 2 of 4 is held out: its labels are not learned from.
    """
    docs = documents(spark, data_dir)
    known = language_id.learn_prototypes(docs.where(_fold(4) != 2))
    return (language_id.identify_language(docs, known)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shuffled shards whose numbers of rows differ by one at most."""
    return sharding.shuffled_shards(documents(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 of their three-word shingles."""
    return ngram_join.ngram_jaccard_components(documents(spark, data_dir), width=3, percent=90)


def token_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    pieces = subword.Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = subword.encode_documents(documents(spark, data_dir), pieces, decode=True)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, in runs of ten words or more."""
    found = decontaminate.benchmark_overlap(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), 10)
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the formatted texts.

    Per conversation: number and SHA-256 of its turns (role, line end, text, line end), length
    and SHA-256 of the text under the loss mask, and the length of the formatted text.
    """
    turns, loss = parsed_turns(F.col("formatted")), masked_text(F.col("formatted"), F.col("mask"))
    return (format_conversations(linear_trees(conversations)).withColumn("turns", turns).withColumn("loss", loss)
            .select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                           256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document: ``doc_id, held_out, score, predicted``.

    Fold 0 of 5 is held out: its labels are not learned from. A score of 0.3 or more is good.
    """
    docs = documents(spark, data_dir)
    model = line_quality.learn_quality(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    return line_quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The nearest rows by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k)


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of the documents, grouped under their most frequent spelling."""
    return spelling.spelling_forms(spelling.count_words(docs))


def label_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth labelled embedding."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
