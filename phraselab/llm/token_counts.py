"""Exact token statistics of a corpus for every context limit at once.

Documents are encoded once and aggregated by their length. Sums over longer lengths then answer
for each limit how many documents fit, how many tokens they hold and what truncation costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from phraselab.llm.words import small_batches
from phraselab.session import materialize

_BLOCK = 4096


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer of a JSON text, made once per Python worker: a worker keeps the memory of each one it makes."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.encode_special_tokens = True
    return made


def _lengths(definition):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            counts = []
            for at in range(0, len(texts), 64):
                counts += [len(e) for e in tokenizer.encode_batch_fast(texts[at:at + 64], add_special_tokens=False)]
            sizes = pd.Series(counts, dtype="int64").value_counts()
            yield pd.DataFrame({"n_tokens": sizes.index, "n_docs": sizes.to_numpy()})
    return run


def token_length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens, n_docs``: how many documents encode to each number of tokens.

    ``tokenizer_file`` is a tokenizer in JSON form, read here once and sent to the executors.
    Special tokens' names in a text are ordinary text. Null and empty texts have 0 tokens.
    """
    small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    return (docs.select("text").mapInPandas(_lengths(definition), "n_tokens long, n_docs long")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_limit_table(histogram: DataFrame) -> DataFrame:
    """What a context limit of ``n_tokens`` means, for every length that occurs.

    Adds to ``n_tokens, n_docs``: ``docs_longer`` and ``tokens_longer`` (documents above the limit
    and their tokens), ``tokens_fitting``, ``tokens_truncated`` (tokens left when longer documents
    are cut at the limit) and ``quantile`` (share of documents that fit). A limit between two
    lengths L < M keeps L's counts; only ``tokens_truncated`` grows by ``docs_longer`` per token.
    An empty histogram gives an empty table.

    Sums run within blocks of lengths and over the blocks' totals, so no task holds all lengths.
    """
    held = materialize(histogram, "token-lengths").withColumn("tokens", F.col("n_tokens") * F.col("n_docs")).withColumn(
        "block", F.floor(F.col("n_tokens") / _BLOCK))
    after = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    blocks = (held.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"),
                      *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt")))
    longer = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (held.join(blocks, "block")
            .withColumn("docs_longer", F.col("d_after") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
            .withColumn("tokens_fitting", F.col("t_all") - F.col("tokens_longer"))
            .select("n_tokens", "n_docs", "docs_longer", "tokens_longer", "tokens_fitting",
                    (F.col("tokens_fitting") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
                    (1 - F.col("docs_longer") / F.col("d_all")).alias("quantile")))
