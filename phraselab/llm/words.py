"""Word hashing shared by the operators that compare texts by their word sequences."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

# Stands for a null id inside pandas code, where one null would turn a batch's ids into floats.
NO_ID = -(1 << 63)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _FOLD
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * _MIX + mix(hashes[i:i + n])
    return mix(total)


def split_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words: A-Z count as a-z, and ASCII white space separates words."""
    return word_hashes(text.encode("utf-8", "surrogatepass").lower().split() if text else [])


def shingle_set(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the runs of ``width`` words, and where each first occurs.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    return np.unique(sequence_hashes(words, max(1, min(width, len(words)))), return_index=True)


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Bounds the part of a table that a Python worker holds at once, unless the session has its own bound.

    Spark counts rows by default, and ten thousand texts can be a large part of a worker's memory.
    """
    bound = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(bound, None) is None:
        spark.conf.set(bound, size)


def releasing(run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """Makes a task give memory that it no longer needs back to the system.

    Spark keeps Python workers for later tasks. What an idle one holds is missing in the next stage, and
    what a busy one keeps of each batch adds up with the next.
    """
    def release() -> None:
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
            trim(0)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch
            del batch
            release()

    def wrapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(each(batches))
        release()
    return wrapped


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` (null as :data:`NO_ID`) and ``text``, for pandas code, in small batches."""
    small_batches(docs.sparkSession)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def with_null_ids(found: DataFrame) -> DataFrame:
    """Turns :data:`NO_ID` back into null."""
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
