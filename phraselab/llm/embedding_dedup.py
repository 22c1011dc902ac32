"""Near-duplicate embeddings by cosine, exactly, in tiles.

Unit vectors are rotated to their principal axes, so that the leading dimensions hold most of
each product. For a pair of tiles the leading part of all products comes first. The norms of
what is left bound the rest, so nearly all pairs are given up early; the others go on, some
dimensions at a time, to the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.llm.components import connected_components
from phraselab.session import materialize

TILE = 8192
_BLOCK = 1024
_STEPS = 4


def _unit(embedding) -> np.ndarray | None:
    """The vector at length 1, or None when it has no direction."""
    if embedding is None or not len(embedding):
        return None
    v = np.array(embedding, dtype=np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or not top:
        return None
    v = v / top
    return v / np.linalg.norm(v)


def _prepare(axes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = axes.value
        for batch in batches:
            units = [_unit(e) for e in batch["embedding"]]
            units = [u @ turn if u is not None and len(u) == len(turn) else u for u in units]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "size": [0 if u is None else len(u) for u in units],
                                "unit": [None if u is None else u.tobytes() for u in units]})
    return run


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For n nodes with links i-j, the smallest node of each one's component."""
    low = np.arange(n)
    while len(i):
        m = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, low[i], m)
        np.minimum.at(new, low[j], m)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    return low


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two sets of rotated unit vectors with cosine of ``threshold`` or more."""
    size = a.shape[1]
    cuts = np.linspace(0, size, min(_STEPS, size) + 1).astype(int)
    rest = [[np.sqrt((x[:, c:] ** 2).sum(axis=1)) for c in cuts[1:]] for x in (a, b)]
    sums = a[:, :cuts[1]] @ b[:, :cuts[1]].T
    slack = 1e-9 if len(cuts) > 2 else 0.0
    i, j = np.nonzero(sums + np.outer(rest[0][0], rest[1][0]) >= threshold - slack)
    if len(i) * 20 > sums.size:  # many are near: the whole product is cheaper
        return np.nonzero(a @ b.T >= threshold)
    sums = sums[i, j]
    for s in range(1, len(cuts) - 1):
        part = slice(cuts[s], cuts[s + 1])
        sums = sums + np.einsum("ij,ij->i", a[i, part], b[j, part])
        last = s == len(cuts) - 2
        keep = sums + (0 if last else rest[0][s][i] * rest[1][s][j]) >= threshold - (0 if last else slack)
        i, j, sums = i[keep], j[keep], sums[keep]
    return i, j


def _compare(threshold: float):
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first, second = key[1], key[2]
        side = [group[group["tile"] == t] for t in dict.fromkeys((first, second))]
        ids = np.concatenate([s["vec_id"].to_numpy(dtype=np.int64) for s in side])
        rows = [np.frombuffer(b"".join(s["unit"]), np.float64).reshape(len(s), key[0]) for s in side]
        offset = len(rows[0]) if len(side) == 2 else 0
        counts, edges = np.zeros(len(ids), dtype=np.int64), []
        for x in range(0, len(rows[0]), _BLOCK):
            for y in range(x if len(side) == 1 else 0, len(rows[-1]), _BLOCK):
                i, j = linked(rows[0][x:x + _BLOCK], rows[-1][y:y + _BLOCK], threshold)
                i, j = i + x, j + y + offset
                if len(side) == 1:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    counts += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                    nodes = np.unique(np.concatenate([i, j]))
                    low = _spanning(np.searchsorted(nodes, i), np.searchsorted(nodes, j), len(nodes))
                    edges.append(np.stack([nodes, nodes[low]]))
        low = _spanning(*(np.concatenate(edges, axis=1) if edges else np.empty((2, 0), np.int64)), len(ids))
        hit = np.flatnonzero(counts)
        return pd.DataFrame({"a": ids[hit], "b": ids[low[hit]], "n": counts[hit]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, pca_sample: int = 2000) -> DataFrame:
    """Links and groups of embeddings whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id, embedding``; other columns are ignored. Returns per row ``vec_id,
    n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id reachable by
    links) and ``kept`` (true for that vector). Null, empty and zero vectors, and those with a null
    or non-finite component, link with nothing, nor do vectors of different lengths with each
    other. Rows with a null vec_id link with nothing; a repeated vec_id counts once.

    The axes come from ``pca_sample`` vectors. They decide how early a pair is given up, not
    whether it is found. A task holds two tiles of about ``TILE`` vectors, whatever the input.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    known = (plain.where("vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)")
             .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    sample = [u for r in known.orderBy(F.xxhash64("vec_id")).limit(pca_sample).collect()
              if (u := _unit(r["embedding"])) is not None]
    size = max(map(len, sample), key=[len(u) for u in sample].count, default=1)
    same = np.array([u for u in sample if len(u) == size]).reshape(-1, size)
    axes = np.linalg.eigh(same.T @ same)[1][:, ::-1]
    units = materialize(known.mapInPandas(_prepare(spark.sparkContext.broadcast(axes)),
                                          "vec_id long, size int, unit binary").where("size > 0"), "units")
    tiles = 1 + units.count() // TILE
    pairs = (units.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .select("size", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                     "tile", "vec_id", "unit"))
    found = materialize(pairs.repartition(2 * tiles * (tiles + 1), "size", "first", "second")
                        .groupBy("size", "first", "second")
                        .applyInPandas(_compare(threshold), "a long, b long, n long"), "vector-links")
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (plain.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
