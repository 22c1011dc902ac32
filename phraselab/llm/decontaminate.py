"""Finds benchmark passages in documents by winnowed fingerprints.

Both sides keep the smallest k-gram hash of each window. Shared fingerprints are extended to
the longest equal word run, so every shared passage of ``min_words`` words is found, with its
whole extent. Reference texts shorter than that must occur as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from phraselab.llm.winnowing import PassageIndex, batches_of
from phraselab.llm.words import id_and_text, sequence_hashes, with_null_ids
from phraselab.session import materialize

GRAM = 5
OVERLAP = "n_words long, spans array<struct<start:long,end:long>>, items array<long>"


class _Passages:
    def __init__(self, rows: list, min_words: int):
        self.min_words = min_words
        self.items = [r["item_id"] for r in rows]
        self.index = PassageIndex([r["text"] for r in rows], GRAM, min_words - GRAM + 1)
        # short texts by length, from the hash of the whole text to the texts
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, ids in enumerate(self.index.texts):
            if 0 < len(ids) < min_words:
                self.short[len(ids)][int(sequence_hashes(ids.astype(np.uint64), len(ids))[0])].append(i)
        self.short = {n: dict(v) for n, v in self.short.items()}

    def runs(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Equal word runs as (start, end, reference text)."""
        done: dict[tuple[int, int], int] = {}
        for q, item, p in self.index.candidates(ids):
            own = self.index.texts[item]
            if len(own) < self.min_words or done.get((item, q - p), -1) > q:
                continue
            left = min(p, q)
            differ = np.flatnonzero(own[p - left:p] != ids[q - left:q])
            start = q - left + (int(differ[-1]) + 1 if len(differ) else 0)
            right = min(len(own) - p, len(ids) - q)
            differ = np.flatnonzero(own[p:p + right] != ids[q:q + right])
            end = q + (int(differ[0]) if len(differ) else right)
            done[item, q - p] = end
            if end - start >= self.min_words:
                yield start, end, item
        for n, texts in self.short.items():
            hashes = sequence_hashes(ids.astype(np.uint64), n)
            for at in np.flatnonzero(np.isin(hashes, np.fromiter(texts, np.uint64, len(texts)))).tolist():
                for item in texts[int(hashes[at])]:
                    if np.array_equal(self.index.texts[item], ids[at:at + n]):
                        yield at, at + n, item


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": s, "end": e} for s, e in out]


def _scan(passages, keys: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = passages.value
        for batch in batches:
            counts, spans, items = [], [], []
            for _, texts in batches_of(batch["text"]):
                # one id sequence for many texts; a 0 between two texts matches nothing
                starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in texts])])
                ids = found.index.ids([w for t in texts for w in (*t, b"")])
                own = [([], set()) for _ in texts]
                for start, end, item in found.runs(ids):
                    d = int(np.searchsorted(starts, start, side="right")) - 1
                    own[d][0].append((start - int(starts[d]), end - int(starts[d])))
                    own[d][1].add(found.items[item])
                counts += [len(t) for t in texts]
                spans += [_merged(s) for s, _ in own]
                items += [sorted(i) for _, i in own]
            yield pd.DataFrame({**{k: batch[k] for k in keys}, "n_words": counts, "spans": spans,
                                "items": items})
    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, min_words: int = 10,
                      block_bytes: int = 64 << 20) -> DataFrame:
    """Word spans of every document that also occur in a benchmark text.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``; other columns are
    ignored. Returns a row per document: ``doc_id, n_words``, ``spans`` (merged word ranges
    inside passages of ``min_words`` or more consecutive equal words, or a whole shorter
    benchmark text) and ``items`` (the benchmark texts found, ascending). Null texts have no
    words; benchmark rows with null ids or texts, or without words, match nothing.

    The benchmark is broadcast while its texts have at most ``block_bytes`` bytes. A larger one
    is cut into blocks of about that size, and the documents are scanned once per block.
    """
    if min_words < GRAM:
        raise ValueError(f"min_words must be at least {GRAM}")
    sc = docs.sparkSession.sparkContext
    bench = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    blocks = 1 + int(bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    texts = id_and_text(docs)

    def block(i: int):
        rows = bench.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        return sc.broadcast(_Passages(rows, min_words))

    if blocks == 1:
        return with_null_ids(texts.mapInPandas(_scan(block(0), ["doc_id"]), f"doc_id long, {OVERLAP}"))
    numbered = materialize(texts.withColumn("row", F.monotonically_increasing_id()), "numbered")
    parts = None
    for i in range(blocks):
        part = materialize(numbered.mapInPandas(_scan(block(i), ["row", "doc_id"]),
                                                f"row long, doc_id long, {OVERLAP}"), "overlap")
        parts = part if parts is None else parts.unionByName(part)
    merge = F.udf(lambda spans: _merged([(s["start"], s["end"]) for s in spans]),
                  "array<struct<start:long,end:long>>")
    return with_null_ids(parts.groupBy("row", "doc_id")
            .agg(F.max("n_words").alias("n_words"), merge(F.flatten(F.collect_list("spans"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row"))
