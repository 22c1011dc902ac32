"""TextRank over the word graph of foreground phrases.

Words are nodes; each foreground phrase adds its foreground count to the undirected edge
between its two words. Ranks solve r(i) = (1-d)/N + d * sum_j r(j) * w(i,j) / W(j) and are
found by power iteration with DataFrame joins: each step sends every node's rank along its
edges (a join keyed by the sending node) and sums what each node receives. The edge table
is hash-partitioned once and checkpointed with that partitioning, so no step shuffles the
edges: by receiver when the rank table (one row per node, size-checked) is broadcast, so
the sums need no shuffle either; otherwise by sender, next to the sender's rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from phraselab.functions.text import first_word, second_word
from phraselab.operators.joins import DEFAULT_BROADCAST_ROWS
from phraselab.session import reliable_checkpoint

DAMPING = 0.85


def word_graph(bigram_counts: DataFrame) -> DataFrame:
    """(src, dst, w): both directions of every undirected edge with its summed weight."""
    x, y = first_word("ngram"), second_word("ngram")
    undirected = (bigram_counts.where((F.col("fg") > 0) & (x != y))
                  .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), F.col("fg").alias("w"))
                  .groupBy("a", "b").agg(F.sum("w").alias("w")))
    return (undirected.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
            .unionByName(undirected.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")))


def textrank(bigram_counts: DataFrame, damping: float = DAMPING, tol: float = 1e-12,
             max_iter: int = 1000, check_every: int = 10,
             broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(word, rank, degree) of every word on at least one foreground edge; ranks sum to 1.

    Iterates until the L1 change of the rank vector is below ``tol`` (checked every
    ``check_every`` steps); each step's ranks are checkpointed, so plans stay one step
    long. The
    rank vector is broadcast to the edge partitions when the node count is under
    ``broadcast_rows``; otherwise it is joined to the sender-partitioned edges.
    """
    spark = bigram_counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    edges = word_graph(bigram_counts)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("w_total"),
                                          F.count(F.lit(1)).alias("degree"))
    coef = (edges.join(out_weight.select("src", "w_total"), "src")
            .select("src", "dst", (F.col("w") / F.col("w_total")).alias("c")))
    nodes = reliable_checkpoint(out_weight.select(F.col("src").alias("node"), "degree",
                                                  "w_total"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("word"), F.lit(0.0).alias("rank"), "degree")
    small = n <= broadcast_rows
    # With the ranks broadcast, edges live with their receiver and each step needs no
    # shuffle at all; otherwise they live with their sender, next to its rank.
    coef = reliable_checkpoint(coef.repartition(parts, "dst" if small else "src"))
    base = (1.0 - damping) / n
    # Start from the walk's stationary distribution without teleporting (proportional to
    # each node's edge weight on an undirected graph), which is close to the answer.
    total_weight = nodes.agg(F.sum("w_total")).scalar()
    ranks = nodes.select("node", (F.lit(base) + F.lit(damping) * F.col("w_total")
                                  / total_weight).alias("r"))
    for it in range(1, max_iter + 1):
        sender = ranks.select(F.col("node").alias("src"), "r")
        # Every node has an edge, so every node receives a share: no join with the node list.
        new = (coef.join(F.broadcast(sender) if small else sender, "src")
               .groupBy(F.col("dst").alias("node"))
               .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("c"))).alias("r")))
        new = reliable_checkpoint(new)
        if it % check_every == 0:
            delta = (new.join(ranks.withColumnRenamed("r", "old"), "node")
                     .agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0])
            if delta is not None and delta < tol:
                ranks = new
                break
        ranks = new
    else:
        raise RuntimeError(f"ranks did not settle in {max_iter} steps")
    return (ranks.join(nodes.select("node", "degree"), "node")
            .select(F.col("node").alias("word"), F.col("r").alias("rank"), "degree"))
