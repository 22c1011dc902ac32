"""Vectors as numpy arrays, shared by the searches over embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

INFINITE = float("inf")


def finite(vector: Column) -> Column:
    """True for an array of numbers without a null, infinite or NaN component."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < INFINITE))


def of_usual_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has the most frequent length (the shortest of equally frequent ones).

    Vectors of different lengths have no product, and a table of one model's embeddings has one length.
    """
    size = F.size("vector")
    usual = vectors.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(size == (usual["size"] if usual else 0))


def as_matrix(column: pd.Series) -> np.ndarray:
    """One row per vector of the column."""
    return np.stack(column.to_numpy()).astype(np.float64, copy=False) if len(column) else np.empty((0, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed from the first component to the last.

    Equal vectors so get equal products wherever they lie in a matrix, which a matrix product
    does not promise.
    """
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total
