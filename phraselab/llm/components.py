"""Connected components of a link table, computed as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from phraselab.session import materialize


FILE_ROWS = 1 << 20


def materialize_small(df: DataFrame, name: str, rows: int) -> DataFrame:
    """Writes ``df``, of about ``rows`` narrow rows, to the shared folder and reads it back.

    It gets a file per :data:`FILE_ROWS` rows, and at least one per core, not one per shuffle
    partition: a search of many short steps otherwise spends its time on tiny files.
    """
    files = max(df.sparkSession.sparkContext.defaultParallelism, rows // FILE_ROWS)
    return materialize(df.coalesce(files), name)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node id reachable from every node that has a link.

    ``links``, a stored table, has two integer columns, the linked nodes; order, repeats and self-links do not
    matter. Returns ``node, component``, one row per node with a link to another node; an
    empty table gives an empty result. Alternates two star steps: every larger neighbour,
    then every smaller one, is attached to the smallest node of its neighbourhood. The rounds
    grow with the logarithm of the longest chain. Minima are combined before the shuffle, so
    a hub costs one row per task there. Raises when ``max_rounds`` do not settle the result.
    """
    x, y = links.columns[:2]
    edges = materialize_small(
        links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .where("a <> b").distinct(), "components", links.count())
    before = _signature(edges)
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = materialize_small(large, "components", before[0])
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a")
                 .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("m").alias("b"))
                 .where("a <> b").distinct())
        edges = materialize_small(small, "components", before[0])
        after = _signature(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                             .distinct())
