"""SentencePiece encoding and decoding through a table of words and a table of pieces.

A corpus has far fewer different words than words, so each is encoded once, relationally: all its
substrings up to the longest piece are joined to the piece table, the hits are grouped by word into
a lattice, and one fold over the lattice chooses the segmentation. Long words, such as rules of dashes,
have too many places for that and are encoded one by one. The documents then only look their words up.

Words are the runs between places that no piece spans, which includes every space, so encoding
them one by one gives the same pieces as encoding the text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from phraselab.llm.words import id_and_text, mix, releasing, with_null_ids
from phraselab.session import materialize

SPACE = "▁"  # how the format writes a space
MAX_WORD = 60  # longest word with a lattice, whose places are the bits of one number
MAX_TABLE = 64 << 20  # bytes of the table of words that every Python worker holds
LATTICE_WORDS = 25_000  # per task
ABSENT = np.int32(np.iinfo(np.int32).min)
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A model's pieces: ``text`` by id, ``score`` by id, and the id of byte 0.

    ``text`` is None for pieces that no text contains (control, unknown and byte pieces).
    ``merges`` is true for byte-pair models, whose scores order merges, and false for unigram
    models, whose scores are log probabilities.
    """
    text: list[str | None]
    score: list[float]
    first_byte: int
    merges: bool = True

    @classmethod
    def load(cls, path: str, merges: bool = True) -> Pieces:
        """Reads a SentencePiece model file on the driver."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        hidden = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        return cls([None if hidden(i) else model.id_to_piece(i) for i in ids],
                   [model.get_score(i) for i in ids], next(i for i in ids if model.is_byte(i)), merges)

    def ranked(self) -> list[int]:
        """Ids of the pieces that texts contain, best score first."""
        return sorted((i for i, t in enumerate(self.text) if t), key=lambda i: (-self.score[i], i))

    def as_bytes(self) -> list[bytes]:
        """What each id stands for in UTF-8."""
        return [bytes([i - self.first_byte]) if 0 <= i - self.first_byte < 256 else
                (t or "").replace(SPACE, " ").encode() for i, t in enumerate(self.text)]


class WordCutter:
    """Cuts texts into words and hashes them, for whole arrays of characters at a time."""

    def __init__(self, pieces: Pieces):
        long = [t for t in pieces.text if t and len(t) > 1]
        letters = sorted({c for t in long for c in t})
        self.symbol = np.zeros(0x110000, dtype=np.int16)  # 0: in no piece of several characters
        self.symbol[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1,) * 2, dtype=bool)
        pairs = np.array(sorted({(ord(a), ord(b)) for t in long for a, b in zip(t, t[1:])})).reshape(-1, 2)
        self.joined[self.symbol[pairs[:, 0]], self.symbol[pairs[:, 1]]] = True
        self.powers = np.cumprod(np.full(MAX_WORD, _ODD, dtype=np.uint64))

    def cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Characters of all texts, starts and hashes of their words, and words per text."""
        marked = "".join(SPACE + t for t in texts)
        codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype="<u4").copy()
        codes[codes == 32] = ord(SPACE)
        sizes = np.array([len(t) + 1 for t in texts])
        heads = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        symbols = self.symbol[codes]
        begins = np.ones(len(codes), dtype=bool)
        begins[1:] = ~self.joined[symbols[:-1], symbols[1:]]
        begins[heads] = True
        starts = np.flatnonzero(begins)
        place = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
        if place.max() >= len(self.powers):
            self.powers = np.cumprod(np.full(2 * place.max(), _ODD, dtype=np.uint64))
        hashes = mix(np.add.reduceat(mix(codes.astype(np.uint64) + np.uint64(1)) * self.powers[place], starts))
        return codes, starts, hashes, np.diff(np.searchsorted(starts, heads), append=len(starts))


def _groups(texts: list[str], limit: int = 1 << 16) -> Iterator[list[str]]:
    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t)
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _words(pieces, limit: int = 1 << 17):
    """Distinct words with their counts, added up over a task's texts until ``limit`` are held."""
    return lambda batches: _counted(batches, WordCutter(pieces.value), limit)


def _counted(batches: Iterator[pd.DataFrame], cutter: WordCutter, limit: int) -> Iterator[pd.DataFrame]:
    counts: dict[int, int] = {}
    words: dict[int, str] = {}

    def flush() -> pd.DataFrame:
        out = pd.DataFrame({"hash": np.fromiter(counts, np.int64, len(counts)), "word": list(words.values()),
                            "n": np.fromiter(counts.values(), np.int64, len(counts))})
        counts.clear()
        words.clear()
        return out

    for batch in batches:
        for texts in _groups([t for t in batch["text"] if t]):
            codes, starts, hashes, _ = cutter.cut(texts)
            ends = np.append(starts[1:], len(codes))
            found, first, n = np.unique(hashes.view(np.int64), return_index=True, return_counts=True)
            for h, s, e, k in zip(found.tolist(), starts[first].tolist(), ends[first].tolist(), n.tolist()):
                if h in counts:
                    counts[h] += k
                else:
                    counts[h] = k
                    words[h] = codes[s:e].tobytes().decode("utf-32-le", "surrogatepass")
            if len(counts) > limit:
                yield flush()
    if counts:
        yield flush()


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def _start(edge: Column) -> Column:
    return F.shiftright(edge, 6).bitwiseAND(F.lit(63)).cast("int")


def _end(edge: Column) -> Column:
    return edge.bitwiseAND(F.lit(63)).cast("int")


def _rank(edge: Column) -> Column:
    return F.shiftright(edge, 12).cast("int")


def _merge_fold(edges: Column, size: Column) -> Column:
    """Byte-pair merges as one fold over the lattice, best pieces first.

    The state has a bit for each place where two pieces meet. A piece that spans exactly two
    present ones removes the place between them.
    """
    inner = lambda state, x: state.bitwiseAND(_bit(_end(x)) - _bit(_start(x) + 1))
    ends = lambda state, x: state.bitwiseAND(_bit(_start(x)) + _bit(_end(x))) == _bit(_start(x)) + _bit(_end(x))
    state = F.aggregate(
        F.filter(edges, lambda x: _end(x) - _start(x) > 1), _bit(size + 1) - 1,
        lambda s, x: F.when(ends(s, x) & (inner(s, x) != 0) & (inner(s, x).bitwiseAND(inner(s, x) - 1) == 0),
                            s.bitwiseXOR(inner(s, x))).otherwise(s))
    kept = F.transform(F.array(state), lambda s: F.filter(edges, lambda x: ends(s, x) & (inner(s, x) == 0)))[0]
    return F.transform(F.array_sort(F.transform(kept, lambda x: F.struct(_start(x), _rank(x).alias("rank")))),
                       lambda x: x["rank"])


def _viterbi_fold(edges: Column, size: Column) -> Column:
    """The segmentation with the largest sum of scores, ties to the piece that starts first."""
    place = lambda total, start, rank: F.struct(total.alias("sum"), start.alias("start"), rank.alias("rank"))
    first = F.concat(F.array(place(F.lit(0.0), F.lit(0), F.lit(0))),
                     F.array_repeat(place(F.lit(float("-inf")), F.lit(0), F.lit(0)), size))
    by_place = F.array_sort(F.transform(edges, lambda x: F.struct(
        _end(x["code"]).alias("end"), _start(x["code"]).alias("start"), _rank(x["code"]).alias("rank"), x["score"])))
    best = F.aggregate(by_place, first, lambda b, x: F.transform(b, lambda old, i: F.when(
        (i == x["end"]) & (F.get(b, x["start"])["sum"] + x["score"] > old["sum"]),
        place(F.get(b, x["start"])["sum"] + x["score"], x["start"], x["rank"])).otherwise(old)))
    back = lambda b: F.aggregate(
        F.sequence(F.lit(1), size), F.struct(size.alias("at"), F.expr("cast(array() as array<int>)").alias("ranks")),
        lambda s, _: F.when(s["at"] > 0, F.struct(F.get(b, s["at"])["start"].alias("at"), F.concat(
            F.array(F.get(b, s["at"])["rank"]), s["ranks"]).alias("ranks"))).otherwise(s))["ranks"]
    return F.transform(F.array(best), back)[0]


def _merge(word: str, rank: dict[str, int], score: list[float]) -> list[int]:
    """Where pieces start after all byte-pair merges: best score first, then from the left."""
    size = len(word)
    ends, before = [*range(1, size + 1)], [*range(-1, size)]  # of the piece that starts at a place
    queue: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        middle = ends[start]
        if middle < size and (r := rank.get(word[start:ends[middle]])) is not None:
            heappush(queue, (-score[r], start, middle, ends[middle]))

    for i in range(size - 1):
        offer(i)
    while queue:
        _, start, middle, end = heappop(queue)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], before[end] = end, 0, start
            offer(start)
            if start:
                offer(before[start])
    return [i for i, end in enumerate(ends) if end]


def _best_sum(word: str, rank: dict[str, int], score: list[float], longest: int, worst: float) -> list[int]:
    """Where pieces start in the segmentation with the largest sum, ties to the piece that starts first."""
    sums, back = [0.0], [0]
    for end in range(1, len(word) + 1):
        best, at = float("-inf"), end - 1
        for start in range(max(0, end - longest), end):
            r = rank.get(word[start:end])
            if r is not None or start == end - 1:
                total = sums[start] + (worst if r is None else score[r])
                if total > best:
                    best, at = total, start
        sums.append(best)
        back.append(at)
    starts, at = [], len(word)
    while at:
        at = back[at]
        starts.append(at)
    return starts[::-1]


def _encode_long(pieces):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, ranked = pieces.value, pieces.value.ranked()
        rank, score = {model.text[i]: r for r, i in enumerate(ranked)}, [float(model.score[i]) for i in ranked]
        longest, worst = max(map(len, rank), default=1), min(score, default=0.0) - 10

        def ranks(word: str) -> list[int]:
            starts = _merge(word, rank, score) if model.merges else _best_sum(word, rank, score, longest, worst)
            found = (word[a:b] for a, b in zip(starts, [*starts[1:], len(word)]))
            return [rank[p] if p in rank else len(ranked) + ord(p) for p in found]
        for batch in batches:
            yield pd.DataFrame({"hash": batch["hash"], "ranks": [ranks(w) for w in batch["word"]]})
    return run


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Turns a table of ``hash, word`` into ``hash, ranks``: the word's pieces.

    Words have at least one character, with spaces written as in the pieces, and distinct hashes. A
    piece's rank is its place in :meth:`Pieces.ranked`; a character without a piece has the number of
    pieces plus its code point. Words of up to ``MAX_WORD`` characters go through the lattice.
    """
    shared = words.sparkSession.sparkContext.broadcast(pieces)
    long = words.where(F.length("word") > MAX_WORD).select("hash", "word").repartition("hash")
    return (_encode_short(words.where(F.length("word") <= MAX_WORD), pieces)
            .unionByName(long.mapInPandas(_encode_long(shared), "hash long, ranks array<int>")))


def _encode_short(words: DataFrame, pieces: Pieces) -> DataFrame:
    """:func:`encode_words` by lattices.

    An edge of the lattice is one number made of rank, start and end, so that edges sort by rank.
    """
    ranked = pieces.ranked()
    rows = [(pieces.text[i], r, float(pieces.score[i])) for r, i in enumerate(ranked)]
    longest = max((len(t) for t, _, _ in rows), default=1)
    worst = min((s for _, _, s in rows), default=0.0) - 10
    table = words.sparkSession.createDataFrame(rows, "piece string, rank long, score double")
    code = F.shiftleft(F.coalesce("rank", F.ascii("piece") + F.lit(len(ranked)).cast("long")), 12) + F.col("start") * 64 + F.col("end")
    edge = code if pieces.merges else F.struct(code.alias("code"), F.coalesce("score", F.lit(worst)).alias("score"))
    # dealt by word first: the lattice, twenty times as many rows, then needs no shuffle; a number of
    # tasks that is given keeps adaptive execution from merging the small words into few large lattices
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, words.count() // LATTICE_WORDS)
    edges = (words.select("hash", "word", F.length("word").alias("size")).repartition(tasks, "hash")
             .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
             .withColumn("end", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("size"), F.col("start") + longest))))
             .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start")))
             .select("hash", "size", "start", "end", "piece")
             .join(F.broadcast(table), "piece", "left")  # the model's pieces, whatever the corpus
             .where("rank is not null or end = start + 1").select("hash", "size", edge.alias("edge")))
    fold = _merge_fold if pieces.merges else _viterbi_fold
    return (edges.groupBy("hash").agg(F.max("size").alias("size"), F.sort_array(F.collect_list("edge")).alias("edges"))
            .select("hash", fold(F.col("edges"), F.col("size")).alias("ranks")))


class _Table:
    """Ranks of the pieces by word hash, in flat arrays: word i has the ids from place i to place i + 1.

    ``hashes`` are in order. A corpus uses few of all possible ranks, so an id takes two bytes: its number among them.
    """

    def __init__(self, hashes: np.ndarray, places: np.ndarray, ranks: np.ndarray):
        self.ranks = np.flatnonzero(np.bincount(ranks)).astype(np.int32)
        number = np.zeros(1 + max(self.ranks, default=0), np.uint16 if len(self.ranks) <= 1 << 16 else np.int32)
        number[self.ranks] = np.arange(len(self.ranks))
        self.hashes, self.places, self.ids = hashes, places.astype(np.uint32), number[ranks]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of all words in a row, ranks per word, and which words are here; others have one, ABSENT."""
        if not len(self.hashes):
            return np.full(len(hashes), ABSENT), np.ones(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        starts = self.places[at].astype(np.int64)
        sizes = np.where(known, self.places[at + 1] - starts, 1)
        ends = np.cumsum(sizes)
        ids = self.ranks[self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]]
        ids[(ends - sizes)[~known]] = ABSENT
        return ids, sizes, known


def _as_ids(ranks: np.ndarray, ranked: np.ndarray, first_byte: int) -> np.ndarray:
    """Piece ids by rank; characters without a piece become the ids of their bytes."""
    ids = np.where(ranks == ABSENT, ABSENT, ranked[np.clip(ranks, 0, len(ranked) - 1)])
    odd = ranks >= len(ranked)
    if not odd.any():
        return ids
    raw = [np.frombuffer(chr(i).encode("utf-8", "surrogatepass"), np.uint8) + np.int32(first_byte)
           for i in (ranks[odd] - len(ranked)).tolist()]
    sizes = np.ones(len(ids), dtype=np.int64)
    sizes[odd] = [len(r) for r in raw]
    out = np.repeat(ids, sizes)
    out[np.repeat(odd, sizes)] = np.concatenate(raw)
    return out


def _split_ids(ranks: np.ndarray, cuts: np.ndarray, ranked: np.ndarray, first_byte: int) -> list[np.ndarray]:
    """:func:`_as_ids` for each text of a row of ranks; ``cuts`` are where texts after the first start."""
    odd = np.unique(np.searchsorted(cuts, np.flatnonzero(ranks >= len(ranked)), side="right"))
    parts = np.split(np.where(ranks == ABSENT, ABSENT, ranked[np.clip(ranks, 0, len(ranked) - 1)]), cuts)
    bounds = [0, *cuts, len(ranks)]
    for i in odd:  # characters without a piece make a text longer
        parts[i] = _as_ids(ranks[bounds[i]:bounds[i + 1]], ranked, first_byte)
    return parts


def _decode(pieces):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pieces.value.as_bytes()
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]
                     for ids in batch["token_ids"]]
            yield batch.assign(decoded=texts)
    return run


def _encode(pieces, table):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter, first_byte = WordCutter(pieces.value), pieces.value.first_byte
        ranked = np.array(pieces.value.ranked(), dtype=np.int32)
        for batch in batches:
            at = 0
            for texts in _groups([t or "" for t in batch["text"]]):
                _, _, hashes, words = cutter.cut(texts)
                hashes = hashes.view(np.int64)
                ids, sizes, known = table.value.look_up(hashes)
                cuts = np.cumsum(words)[:-1]
                parts = _split_ids(ids, np.cumsum(sizes)[cuts - 1], ranked, first_byte)
                absent = [[] if k.all() else h[~k] for h, k in zip(np.split(hashes, cuts), np.split(known, cuts))]
                yield batch.iloc[at:at + len(texts)].assign(
                    token_ids=[p if t else p[:0] for p, t in zip(parts, texts)],
                    absent=[a if t else [] for a, t in zip(absent, texts)])
                at += len(texts)
    return run


def _fill(pieces):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranked = np.array(pieces.value.ranked(), dtype=np.int32)
        for batch in batches:
            full = []
            for ids, absent, found in zip(batch["token_ids"], batch["absent"], batch.pop("found")):
                if len(absent):
                    known = {f["hash"]: _as_ids(np.array(f["ranks"], np.int32), ranked, pieces.value.first_byte) for f in found}
                    parts = np.split(ids, np.flatnonzero(ids == ABSENT))
                    ids = np.concatenate([parts[0], *(x for h, p in zip(absent, parts[1:]) for x in (known[h], p[1:]))])
                full.append(ids)
            yield batch.drop(columns="absent").assign(token_ids=full)
    return run


def encode_documents(docs: DataFrame, pieces: Pieces, decode: bool = False, max_table: int = MAX_TABLE) -> DataFrame:
    """``doc_id, text, token_ids`` for every document; other columns are ignored.

    Byte-pair models give the ids that the format's own library gives, for models that leave texts
    as they are and put a space in front. Characters without a piece become their bytes. Null and empty texts have no ids.

    With ``decode`` there is a column ``decoded``: the text that the ids stand for. It equals the
    text, except that the format reads its own sign for a space, U+2581, as a space. A null text
    comes back empty.

    The words' ids are broadcast, the most frequent ones first, up to ``max_table`` bytes. Rarer words are
    joined in by hash and put in their places.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pieces)
    texts = id_and_text(docs)
    words = materialize(texts.mapInPandas(releasing(_words(shared)), "hash long, word string, n long")
                        .groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n")), "words")
    encoded = materialize(encode_words(words, pieces), "word-pieces")
    common, least = encoded, 0
    room = F.sum(12 + 2 * F.size("ranks")).alias("room")
    if (encoded.agg(room).first()["room"] or 0) > max_table:
        held, counted = 0, encoded.join(words.select("hash", "n"), "hash")
        for row in counted.groupBy("n").agg(room).orderBy(F.col("n").desc()).toLocalIterator():
            held += row["room"]
            if held > max_table:
                least = row["n"] + 1
                break
        common = counted.where(F.col("n") >= least)
    found = common.select("hash", "ranks").orderBy("hash").toArrow()
    lists = found["ranks"].combine_chunks()
    table = spark.sparkContext.broadcast(_Table(found["hash"].to_numpy(), lists.offsets.to_numpy(), lists.values.to_numpy()))
    schema = "doc_id long, text string, token_ids array<int>"
    finish, full = (_decode(shared), f"{schema}, decoded string") if decode else (lambda batches: batches, schema)
    encode = _encode(shared, table)
    if not least:
        return with_null_ids(texts.mapInPandas(
            releasing(lambda batches: finish(b.drop(columns="absent") for b in encode(batches))), full))
    out = texts.mapInPandas(encode, f"{schema}, absent array<long>")
    out = materialize(out.withColumn("row", F.monotonically_increasing_id()), "encoded")
    rare = (out.select("row", F.explode(F.array_distinct("absent")).alias("hash")).join(encoded, "hash")
            .groupBy("row").agg(F.collect_list(F.struct("hash", "ranks")).alias("found")))
    return with_null_ids(out.join(rare, "row", "left").drop("row")
                         .mapInPandas(lambda batches: finish(_fill(shared)(batches)), full))
