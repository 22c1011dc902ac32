"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A similarity join with prefix filtering: under one global order of the n-grams, rarest
first, two sets that are similar enough share an n-gram among the first few of each. Only
documents that share such a prefix n-gram are compared.

* One pass over the texts finds classes of documents with equal n-gram sets and a word count
  sketch of fixed size (one counter per hash bucket). An n-gram ranks by the count of its rarest
  word, which bounds its own. Any order gives the same result; this one keeps shared boilerplate
  out of the prefixes.
* A second pass writes each class's prefix n-grams, and a bit per cell of the hash range: whether
  the set has an odd number of n-grams there.
* The few documents of a rare n-gram are compared with each other. Where an n-gram has a crowd
  of documents, each is compared with a few leaders of that n-gram first. Documents linked that way need no
  comparison with each other, so a large group of near copies costs a few comparisons per member.
* Members of a crowd that are still apart get new prefixes, by how many of them hold each n-gram. A
  document too far from the centre of its group then has only its own changes in its prefix, and meets
  only documents with the same changes instead of the whole group. The most central documents lead,
  then pairs in different components are joined in full.
* Length, position and suffix bounds discard pairs; the rest are verified once, exactly. The
  suffix bound is the number of cells whose bits differ: each holds an n-gram that only one set has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from phraselab.llm.components import connected_components, materialize_small
from phraselab.llm.words import id_and_text, mix, releasing, shingle_set, split_words, with_null_ids
from phraselab.session import materialize

SKETCH_BITS = 20
SLICE = 1 << 14
LEADER_ROUNDS = 6
CROWD = 32
LEADERS = 8
PICKED = 2
CELL_BITS = 9
MAX_BROADCAST = 1 << 20  # ids of 8 bytes


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    spread = mix(shingles + np.uint64(len(shingles)))
    with np.errstate(over="ignore"):
        return int(mix(np.array([spread.sum(dtype=np.uint64)]))[0].astype(np.int64))


def _profiles(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        seen: set[int] = set()
        for batch in batches:
            sizes, classes, fresh = [], [], []
            for text in batch["text"]:
                words = split_words(text)
                s, _ = shingle_set(words, width)
                c = _class_of(s)
                sizes.append(len(s))
                classes.append(c)
                if c not in seen:
                    seen.add(c)
                    fresh.append(words)
            if fresh:
                buckets = (np.concatenate(fresh) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                counts += np.bincount(buckets, minlength=len(counts))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes,
                                "class": classes, "slice": None, "counts": None})
        for i in range(0, len(counts), SLICE):
            part = counts[i:i + SLICE]
            if part.any():
                yield pd.DataFrame({"doc_id": [None], "size": [None], "class": [None],
                                    "slice": [i // SLICE], "counts": [part.astype("<i4").tobytes()]})
    return run


def _sum_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, blob in zip(batch["slice"], batch["counts"]):
            sums[k] = sums.get(k, 0) + np.frombuffer(blob, dtype="<i4").astype("<i8")
    if sums:
        yield pd.DataFrame({"slice": list(sums), "counts": [v.tobytes() for v in sums.values()]})


def _in_order(shingles: np.ndarray, first: np.ndarray, words: np.ndarray, width: int,
              frequency: np.ndarray) -> np.ndarray:
    """The set by the rising count of each n-gram's rarest word, ties by hash."""
    counts = frequency[(words >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    rarest = np.min([counts[first + i] for i in range(min(width, len(words)))], axis=0)
    return shingles[np.argsort(rarest, kind="stable")]


def _odd_cells(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell of the hash range, set where a set has an odd number of n-grams; as 64-bit values."""
    counts = np.bincount((shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=1 << CELL_BITS)
    return np.packbits(counts & 1).view(np.int64)


def _prefixes(width: int, percent: int, frequency):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = split_words(text)
                s, first = shingle_set(words, width)
                c = _class_of(s)
                if not len(s) or c in seen:
                    continue
                seen.add(c)
                n = len(s) - -(-percent * len(s) // 100) + 1
                rows.append((c, len(s), _odd_cells(s),
                             _in_order(s, first, words, width, frequency.value)[:n].view(np.int64)))
            yield pd.DataFrame(rows, columns=["class", "size", "cells", "grams"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "grams": [shingle_set(split_words(t), width)[0].tobytes() for t in batch["text"]]})
    return run


def _listed(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(split_words(t), width)[0].view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "size": [len(s) for s in sets], "grams": sets})
    return run


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """True when ``100 * |x and y| >= percent * |x or y|``, for two sorted distinct sets."""
    need = -(-percent * (len(x) + len(y)) // (100 + percent))
    if min(len(x), len(y)) < need:
        return False
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int((y[at] == x).sum()) >= need


def _verify(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ok = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                  for x, y in zip(batch["x"], batch["y"])]
            yield batch.loc[np.array(ok, dtype=bool), ["a", "b"]]
    return run


def _need(percent: int) -> Column:
    """The n-grams that two sets must share to be similar."""
    return F.ceil(F.lit(percent) * (F.col("size") + F.col("size2")) / F.lit(100 + percent))


def _placed_well(percent: int) -> Column:
    """Length and position bounds of two postings of an n-gram."""
    left = F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2"))
    longest = F.least(F.col("place"), F.col("place2"))
    return (F.least("size", "size2") >= _need(percent)) & (left + longest >= _need(percent))


def _may_be_first(percent: int) -> Column:
    """Whether the n-gram can be the first that two similar sets share: both have enough left from there on."""
    return F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2")) >= _need(percent)


def _few_apart(percent: int) -> Column:
    """Suffix bound of two sets."""
    apart = sum(F.bit_count(F.col("cells")[i].bitwiseXOR(F.col("cells2")[i])) for i in range((1 << CELL_BITS) // 64))
    return apart <= F.col("size") + F.col("size2") - 2 * _need(percent)


def _pairs(met: DataFrame) -> DataFrame:
    return (met.where("node <> node2")
            .select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b"))
            .distinct())


def _by_own_count(grams: DataFrame, percent: int) -> DataFrame:
    """Prefix postings of sets in the order of how many of them hold each n-gram; ``far`` is lowest for central sets."""
    node = Window.partitionBy("node")
    return (grams.select("node", "size", F.explode("grams").alias("gram"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
            .withColumn("place", F.row_number().over(node.orderBy("n", "gram")) - 1)
            .withColumn("far", -F.avg("n").over(node))
            .where((F.col("n") > 1) & (F.col("place") <= F.col("size") - F.ceil(F.lit(percent) * F.col("size") / 100)))
            .select("gram", "node", "size", "place", "far"))


def _with_component(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Postings of n-grams whose documents lie in several components, with the component.

    ``main`` is the component that most documents of the n-gram are in.
    """
    found = connected_components(links)
    held = (postings.join(found, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    split = (held.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
             .groupBy("gram").agg(F.max(F.struct("k", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").select("gram", "main"))
    return held.join(split, "gram")


def _open_pairs(postings: DataFrame) -> tuple[int, int]:
    """Pairs that share an n-gram across components, and postings; counted, not listed."""
    row = (postings.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
           .groupBy("gram").agg(F.sum("k").alias("n"), F.sum(F.col("k") * F.col("k")).alias("own"))
           .agg(F.sum((F.col("n").cast("double") * F.col("n") - F.col("own")) / 2), F.sum("n")).first())
    return int(row[0] or 0), int(row[1] or 0)


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of ``width``-word shingles are similar.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link when
    their sets' Jaccard similarity is at least ``percent`` / 100. Returns one row per input
    row: ``doc_id, n_shingles, component_id``, the smallest doc_id reachable by links. A null
    or blank text has no shingles and links with nothing; documents with equal sets link
    always. Every row is a document of its own: rows that share a doc_id link only by their texts,
    and rows with a null doc_id link like others. A component without any doc_id is null.
    """
    ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if ids[0] == ids[1]:
        return _components(docs, width, percent)
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered")
    found = (_components(rows.select(F.col("row").alias("doc_id"), "text"), width, percent)
             .withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row"))
    smallest = found.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component_id").select("doc_id", "n_shingles", F.col("smallest").alias("component_id"))


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """:func:`ngram_jaccard_components` of rows with an id each, none of them null or repeated."""
    spark = docs.sparkSession
    texts = id_and_text(docs)
    profile = materialize(texts.mapInPandas(
        releasing(_profiles(width)), "doc_id long, size long, class long, slice int, counts binary"), "shingles")
    sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    slices = (profile.where("slice is not null").select("slice", "counts").repartition("slice")
              .mapInPandas(_sum_slices, "slice int, counts binary"))
    for row in slices.collect():  # 2 ** SKETCH_BITS counters at most, whatever the input
        sketch[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], "<i8")
    frequency = spark.sparkContext.broadcast(sketch)

    members = with_null_ids(profile.where("slice is null")).select("doc_id", "size", "class")
    classes = members.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("node"))

    prefixes = materialize(texts.mapInPandas(
        releasing(_prefixes(width, percent, frequency)),
        "class long, size int, cells array<long>, grams array<long>"), "prefixes")
    placed = prefixes.select("class", F.posexplode("grams").alias("place", "gram"))
    # counted where the postings meet, so that they are shuffled once
    shared = placed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where("n > 1")
    heads = materialize(prefixes.drop("grams").dropDuplicates(["class"])
                        .join(classes.where("node is not null"), "class"), "heads")
    cells = heads.select("node", "cells")
    postings = materialize(
        shared.dropDuplicates(["gram", "class"])
        .join(heads.drop("cells"), "class").select("gram", "n", "node", "size", "place"), "postings")

    def verified(pairs: DataFrame) -> DataFrame:
        n = pairs.count()
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        if 2 * n <= MAX_BROADCAST:
            wanted = F.broadcast(wanted)
        sets = materialize(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                           .mapInPandas(releasing(_sets(width)), "doc_id long, grams binary"), "sets")
        side = lambda node, name: sets.select(F.col("doc_id").alias(node), F.col("grams").alias(name))
        return materialize_small(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
                                 .mapInPandas(releasing(_verify(percent)), "a long, b long"), "links", n)

    def few(held: DataFrame) -> DataFrame:
        """All pairs of n-grams with few documents; the cells are looked up once per pair."""
        other = held.select("gram", *(F.col(c).alias(f"{c}2") for c in ("node", "size", "place")))
        met = (held.join(other, "gram").where((F.col("node") < F.col("node2")) & _placed_well(percent))
               .select("node", "node2", "size", "size2").distinct())
        return _pairs(met.join(cells, "node").join(cells.toDF("node2", "cells2"), "node2").where(_few_apart(percent)))

    def led(held: DataFrame, turn: int) -> DataFrame:
        """Each document with leaders of its n-grams that are in other components."""
        held = held.join(cells, "node")
        # Each n-gram has its own leaders: with the same ones everywhere, the members of a large group would
        # meet few others, and most of their links would be left to the full join.
        leader = ("node", "size", "place", "cells", "component")
        chosen = F.array(*(F.min(F.struct((F.col("far") if i == 0 else F.lit(0.0)).alias("first"),
                                          F.xxhash64("node", "gram", F.lit(turn), F.lit(i)).alias("then"), "far",
                                          *leader)) for i in range(LEADERS)))
        other = (held.groupBy("gram").agg(chosen.alias("l")).select("gram", F.explode("l").alias("l"))
                 .select("gram", F.col("l.far").alias("far2"), *(F.col(f"l.{c}").alias(f"{c}2") for c in leader)))
        met = held.join(other, "gram").where(
            (F.col("component") != F.col("component2")) & _placed_well(percent) & _few_apart(percent))
        picked = F.array_sort(F.collect_set(F.struct("far2", F.xxhash64("node2", F.lit(turn)), "node2")))
        return _pairs(met.groupBy("node").agg(F.slice(picked, 1, PICKED).alias("l"))
                      .select("node", F.explode("l.node2").alias("node2")))

    def apart(held: DataFrame) -> DataFrame:
        """All pairs of postings in different components. Those in an n-gram's main one are not held against each other."""
        held = held.join(cells, "node")
        other = held.select("gram", *(F.col(c).alias(f"{c}2") for c in ("node", "size", "place", "cells", "component")))
        return _pairs(held.where("component <> main").join(other, "gram").where(
            (F.col("component") != F.col("component2")) & ((F.col("component2") == F.col("main")) | (F.col("node") < F.col("node2")))
            & _may_be_first(percent) & _few_apart(percent)))

    rows = postings.count()
    crowds = postings.where(F.col("n") > CROWD)
    tried = materialize_small(few(postings.where(F.col("n") <= CROWD))
                              .unionByName(led(crowds.withColumns({"component": F.col("node"), "far": F.lit(0.0)}), 0))
                              .distinct(), "pairs", rows)
    links, before = verified(tried), None
    left = materialize_small(_with_component(crowds, links).select("node").distinct(), "apart", rows)
    n_left = left.count()
    if n_left:
        wanted = left.withColumnRenamed("node", "doc_id")
        grams = (texts.join(F.broadcast(wanted) if n_left <= MAX_BROADCAST else wanted, "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).mapInPandas(releasing(_listed(width)), "node long, size int, grams array<long>"))
        crowds = materialize(_by_own_count(grams, percent), "crowds")
        rows = crowds.count()
    for turn in range(1, LEADER_ROUNDS + 1 if n_left else 1):
        held = materialize_small(_with_component(crowds, links), "open", rows)
        pairs, rows = _open_pairs(held)
        if not pairs:
            break
        last = turn == LEADER_ROUNDS or pairs <= 4 * rows or (before is not None and pairs > before // 2)
        before = pairs
        found = materialize_small((apart(held) if last else led(held, turn))
                                  .join(tried, ["a", "b"], "left_anti"), "pairs", pairs if last else rows)
        tried = tried.unionByName(found)
        links = links.unionByName(verified(found))
        if last:
            break

    out = members.join(classes, "class", "left")
    out = out.join(connected_components(links), "node", "left")
    component = F.coalesce("component", "node")
    return out.select("doc_id", F.col("size").alias("n_shingles"),
                      F.when(F.col("size") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
