"""Nearest neighbours by inner product, through learned partitions.

* A bounded sample gives a graph of near neighbours. It is cut into parts of equal size that keep
  neighbours together.
* A linear classifier learns in which parts a vector's neighbours lie. Every row is indexed under
  its most probable part.
* For some queries the true neighbours are found by a scan. They tell how many parts a query must
  visit for the wanted recall: few where vectors form clusters, most where they have no structure.
* Each query is compared with all rows of its most probable parts, and the best ones are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from phraselab.llm.vectors import as_matrix, finite, of_usual_length, products
from phraselab.operators.ranking import top_k_per_group
from phraselab.session import materialize

SAMPLE = 8192
PART_ROWS = 4096  # rows per part, until there are MAX_PARTS
MAX_PARTS = 64
PROBES = 256
TILE = 1 << 14
_BLOCK = 128


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """For each row the numbers of its ``k`` nearest other rows by inner product."""
    near = np.empty((len(x), k), dtype=np.int64)
    for at in range(0, len(x), 1024):
        scores = x[at:at + 1024] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at:at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def _deal(votes: np.ndarray, room: int) -> np.ndarray:
    """Each row's part: the one with most votes that still has room; strongest votes go first."""
    part, votes = np.full(len(votes), -1), votes.copy()
    while (part < 0).any():
        rows = np.flatnonzero(part < 0)
        choice = votes[rows].argmax(axis=1)
        order = np.lexsort((-votes[rows, choice], choice))
        rows, choice = rows[order], choice[order]
        place = np.arange(len(rows)) - np.searchsorted(choice, choice)
        free = room - np.bincount(part[part >= 0], minlength=votes.shape[1])
        taken = place < free[choice]
        part[rows[taken]] = choice[taken]
        votes[:, np.bincount(part[part >= 0], minlength=votes.shape[1]) >= room] = -np.inf
    return part


def _votes(near: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many links of the graph each row has into each part."""
    row = np.repeat(np.arange(len(near)), near.shape[1])
    to = near.ravel()
    cells = np.concatenate([row * parts + part[to], to * parts + part[row]])
    return np.bincount(cells, minlength=len(near) * parts).reshape(-1, parts).astype(np.float64)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cuts the graph into parts of nearly equal size with few links between them.

    Starts from the nearest of some pivot rows; then rows move to where most of their neighbours are.
    """
    room = -(-len(x) * 21 // (20 * parts))
    pivots = x[np.random.default_rng(0).choice(len(x), parts, replace=False)]
    part = _deal(x @ pivots.T, room)
    best, most = part, -1.0
    for _ in range(rounds):
        votes = _votes(near, part, parts)
        inside = votes[np.arange(len(part)), part].sum()
        if inside > most:
            best, most = part, inside
        votes[np.arange(len(part)), part] += 0.5
        part = _deal(votes, room)
    return best


def learn_router(x: np.ndarray, parts: int, neighbours: int = 10, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier that tells the parts of a direction's neighbours.

    ``x`` has unit rows. The last row of weights is the bias.
    """
    if parts < 2 or len(x) <= neighbours:
        return np.zeros((x.shape[1] + 1, 1))
    near = neighbour_graph(x, neighbours)
    part = balanced_parts(x, near, parts)
    wanted = _votes(near, part, parts)
    wanted /= wanted.sum(axis=1, keepdims=True)
    inputs = np.column_stack([x, np.full(len(x), 0.1)])
    step = 2.0 / (np.linalg.eigvalsh(inputs.T @ inputs / len(x))[-1] + 1e-4)
    weights = ahead = np.zeros((inputs.shape[1], parts))
    for t in range(steps):
        chance = np.exp((s := inputs @ ahead) - s.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        new = ahead - step * (inputs.T @ (chance - wanted) / len(x) + 1e-4 * ahead)
        weights, ahead = new, new + t / (t + 3) * (new - weights)
    weights[-1] *= 0.1
    return weights


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The parts of each row, most probable first."""
    return np.argsort(-(_unit(x) @ weights[:-1] + weights[-1]), axis=1, kind="stable")


def _route(weights, visits: int):
    """Adds ``parts``: the ``visits`` most probable parts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(parts=list(_by_chance(as_matrix(batch["vector"]), weights.value)[:, :visits]))
    return run


def _best(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``x`` for each query, ties to the smaller id; never the query's own row."""
    found = []
    for at in range(0, len(q), _BLOCK):
        block = q[at:at + _BLOCK]
        scores = block @ x.T
        scores[query_ids[at:at + _BLOCK, None] == ids] = -np.inf
        least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        slack = 1e-12 * np.linalg.norm(block, axis=1) * np.linalg.norm(x, axis=1).max(initial=0)
        i, j = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = products(block[i], x[j])
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append(pd.DataFrame({"query_id": query_ids[at + i[kept]], "vec_id": ids[j[kept]], "score": exact[kept]}))
    return pd.concat(found)


_FOUND = "query_id long, vec_id long, score double"


def _scan(probes, k: int):
    """The nearest rows of each batch for a few queries."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, q = probes.value
        for batch in batches:
            if len(batch) and len(q):
                ids = batch["vec_id"].to_numpy()
                best = _best(ids, as_matrix(batch["vector"]), query_ids, q, k)
                yield best.merge(batch[["vec_id", "part"]], on="vec_id")
    return run


def _search(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked = group["asks"].to_numpy()
        rows, queries = group[~asked], group[asked]
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(rows["vec_id"].to_numpy(), as_matrix(rows["vector"]),
                     queries["vec_id"].to_numpy(), as_matrix(queries["vector"]), k)
    return run


def _some(df: DataFrame, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``n`` rows, chosen by a hash of the id; 2 ``n`` at most."""
    rows = max(1, df.count())
    held = (df.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(rows)) < n)
            .select("vec_id", "vector").limit(2 * n).toPandas())
    return held["vec_id"].to_numpy(dtype=np.int64), as_matrix(held["vector"])


def _visits(index: DataFrame, queries: DataFrame, weights: np.ndarray, k: int, recall: float) -> int:
    """How many parts a query must visit, measured with ``PROBES`` queries against all rows."""
    ids, q = _some(queries, PROBES, 1)
    if weights.shape[1] == 1 or not len(ids):
        return 1
    probes = index.sparkSession.sparkContext.broadcast((ids, q))
    near = top_k_per_group(index.select("vec_id", "vector", "part").mapInPandas(_scan(probes, k), f"{_FOUND}, part int"),
                           ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select("query_id", "part").toPandas()
    place = np.argsort(_by_chance(q, weights), axis=1)  # of each part in the query's order
    row = np.argsort(ids)[np.searchsorted(np.sort(ids), near["query_id"])]
    needed = np.sort(place[row, near["part"]]) + 1
    return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) if len(needed) else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, as far as they are found.

    ``vectors`` has ``vec_id, embedding``; other columns serve ``is_query`` only. Returns ``query_id,
    rank, vec_id, score``: rank from 1, ties to the smaller vec_id, all other rows if there are no
    more than ``k``. A query never finds the row with its own id. Null, empty and zero vectors, those
    with a null or non-finite component or of an unusual length, and rows without an id take no part.
    Rows that repeat an id count as rows of their own.

    ``recall`` is the share of true neighbours to find. ``SAMPLE`` rows train the partition; every
    row is indexed. Of equal vectors, the k + 1 smallest ids are compared: no other can be among the
    first k. Rows and queries of a part meet in tiles of about ``TILE``, so a large part is many tasks.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = materialize(of_usual_length(plain.where(
        F.col("vec_id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))), "vectors")
    queries = rows.where("asks")
    total = rows.count()
    parts = min(MAX_PARTS, 1 + total // PART_ROWS)
    sample = _some(rows, SAMPLE, 0)[1]
    weights = learn_router(_unit(sample), parts) if len(sample) else np.zeros((1, 1))
    shared = spark.sparkContext.broadcast(weights)

    different = top_k_per_group(rows.select("vec_id", "vector"), ["vector"], [F.asc("vec_id")], k + 1).drop("rank")
    index = materialize(different.mapInPandas(_route(shared, 1), "vec_id long, vector array<double>, parts array<int>")
                        .withColumn("part", F.col("parts")[0]).drop("parts"), "vector-index")
    visits = _visits(index, queries, weights, k, recall)
    asked = (queries.select("vec_id", "vector")
             .mapInPandas(_route(shared, visits), "vec_id long, vector array<double>, parts array<int>")
             .withColumn("part", F.explode("parts")).drop("parts"))

    sizes = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}  # MAX_PARTS rows
    row_tiles = {p: 1 + n // TILE for p, n in sizes.items()}
    query_tiles = 1 + queries.count() * visits // (TILE * parts)
    tiles = F.element_at(F.create_map(*(F.lit(v) for p in row_tiles.items() for v in p)), F.col("part")) \
        if row_tiles else F.lit(1)
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    both = (index.withColumn("row_tile", mine(tiles)).withColumn("query_tile", each(F.lit(query_tiles)))
            .withColumn("asks", F.lit(False))
            .unionByName(asked.where(F.col("part").isin(list(sizes))).withColumn("query_tile", mine(F.lit(query_tiles)))
                         .withColumn("row_tile", each(tiles)).withColumn("asks", F.lit(True))))
    groups = ["part", "row_tile", "query_tile"]
    found = (both.repartition(max(1, 2 * sum(row_tiles.values()) * query_tiles), *groups).groupBy(*groups)
             .applyInPandas(_search(k), _FOUND))
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")
