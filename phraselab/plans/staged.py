"""File-to-file phrase finding: raw count lines to scores, every stage kept on disk.

Stages, each reading only the files of the stages before it:

1. ``parse``        lines -> ``checked_lines/`` (Parquet, one pass) partitioned by
                    ``accepted``: typed rows under ``accepted=true``, the quarantine of
                    rejected lines with their reason under ``accepted=false``
2. ``counts``       parsed rows -> ``unigram_processed/`` and ``bigram_processed/`` (tagged text)
3. ``totals``       count text -> ``totals/`` (six name/value lines, one file)
4. ``word_counts``  count text -> ``word_counts/`` (role-tagged text)
5. ``scores``       phrase counts, word counts and totals -> ``scores/`` (ten sorted shards)

A fresh run refuses to write into an existing folder and stops at the first failing stage.
An output is written next to its place as ``<name>.retry-<id>`` and gets its own name once it
is whole, so a stop inside a stage leaves no half-written folder under that name. A resumed run
keeps every whole output as it is and redoes the rest in order. Should another writer have left
an incomplete folder under the name (one without ``_SUCCESS``), it stays untouched and readers
take the copy next to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.functions.text import DEFAULT_FOREGROUND_YEAR, DEFAULT_STOPWORDS
from phraselab.operators.cleaning import foreground_year
from phraselab.operators.counting import corpus_totals, ngram_counts
from phraselab.operators.scoring import phrase_word_counts, pivot_word_counts, score_features
from phraselab.sources import fs, lines as line_parser, textio

STAGE_OUTPUTS = {
    "parse": ("checked_lines",),
    "counts": (textio.UNIGRAM_DIR, textio.BIGRAM_DIR),
    "totals": ("totals",),
    "word_counts": ("word_counts",),
    "scores": ("scores",),
}
STAGES = tuple(STAGE_OUTPUTS)
CHECKED_SCHEMA = ("file string, line_no bigint, line string, ngram string, year int, "
                  "cnt bigint, reason string, accepted boolean")


class StageError(RuntimeError):
    """A stage failed; later stages were not started."""


class StagedRun:
    """One staged run in ``out_dir``: where each stage output lives and how to produce it."""
    def __init__(self, spark: SparkSession, out_dir: str, resume: bool = False,
                 year: int = DEFAULT_FOREGROUND_YEAR,
                 stopwords: Iterable[str] = DEFAULT_STOPWORDS, shards: int | None = None,
                 score_shards: int = textio.SCORE_SHARDS, folders: dict[str, str] | None = None):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.resume = resume
        self.year = year
        self.stopwords = tuple(stopwords)
        self.shards = shards
        self.score_shards = score_shards
        self.folders = folders or {}
        self.attempt = uuid.uuid4().hex[:8]
        self.location: dict[str, str] = {}

    # -- where each output lives -------------------------------------------------------
    def _place(self, name: str) -> str:
        """The folder of an output: below ``out_dir`` unless ``folders`` names another."""
        return self.folders.get(name, f"{self.out}/{name}").rstrip("/")

    def _committed(self, name: str) -> str | None:
        base = self._place(name)
        for cand in [base] + fs.siblings(self.spark, base):
            if fs.is_committed(self.spark, cand):
                return cand
        return None

    def _produce(self, name: str, write: Callable[[str], None]) -> None:
        """Writes an output unless a resumed run has it whole, then gives it its own name."""
        if self.resume and (found := self._committed(name)):
            self.location[name] = found
            return
        base = self._place(name)
        if not self.resume and fs.exists(self.spark, base):
            raise FileExistsError(f"the output folder {base} exists already")
        target = f"{base}.retry-{self.attempt}"
        write(target)
        if not fs.exists(self.spark, base):
            fs.rename(self.spark, target, base)
            target = base
        self.location[name] = target

    def path(self, name: str) -> str:
        if name not in self.location:
            found = self._committed(name)
            if found is None:
                raise StageError(f"no committed output for {name} under {self.out}")
            self.location[name] = found
        return self.location[name]

    def stage_done(self, stage: str) -> bool:
        return all(self._committed(n) is not None for n in STAGE_OUTPUTS[stage])

    # -- stages ------------------------------------------------------------------------
    def _parse(self, raw_lines: DataFrame) -> None:
        accepted = F.col("reason").isNull()
        # the raw text is kept only for rejected lines; accepted ones carry typed fields
        checked = (line_parser.with_parse(raw_lines)
                   .select("file", "line_no", F.when(~accepted, F.col("line")).alias("line"),
                           "ngram", "year", "cnt", "reason", accepted.alias("accepted")))
        self._produce("checked_lines", checked.write.mode("errorifexists").partitionBy("accepted").parquet)

    def checked_lines(self) -> DataFrame:
        return self.spark.read.schema(CHECKED_SCHEMA).parquet(self.path("checked_lines"))

    def quarantine(self) -> DataFrame:
        """Rejected lines with the first reason they fail."""
        return (self.checked_lines().where(~F.col("accepted"))
                .select("file", "line_no", "line", "reason"))

    def _counts(self) -> None:
        rows = (self.checked_lines().where(F.col("accepted"))
                .select("ngram", "year", F.col("cnt").alias("match_count")))
        counts = ngram_counts(rows, stopwords=self.stopwords, is_fg=foreground_year(self.year))
        n = self.shards or int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        # one aggregation feeds both folders
        lines = textio.count_lines(counts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for size, name in ((1, textio.UNIGRAM_DIR), (2, textio.BIGRAM_DIR)):
                of_size = lines.where(F.col("n") == size)
                self._produce(name, lambda path: textio.write_sorted_text(of_size, "ngram", path, n))
        finally:
            lines.unpersist()

    def _read_counts(self) -> DataFrame:
        return textio.read_counts(self.spark, [self.path(textio.UNIGRAM_DIR),
                                               self.path(textio.BIGRAM_DIR)])

    def _totals(self) -> None:
        totals = corpus_totals(self._read_counts())
        self._produce("totals", lambda path: textio.write_totals(totals, path))

    def _word_counts(self) -> None:
        counts = self._read_counts()
        t = self.totals()
        words = phrase_word_counts(counts, t["v1"], t["v2"])
        self._produce("word_counts", lambda path: textio.write_word_counts(words, path, self.shards))

    def totals(self) -> dict:
        row = textio.read_totals(self.spark, self.path("totals")).first()
        return row.asDict()

    def _scores(self) -> None:
        t = self.totals()
        if t["v2"] > 0 and t["c1"] + t["v1"] == 0:
            raise StageError("no word counts survived, so the foreground word model is empty")
        phrases = textio.read_counts(self.spark, self.path(textio.BIGRAM_DIR))
        words = pivot_word_counts(textio.read_word_counts(self.spark, self.path("word_counts")))
        feats = (phrases.select(F.col("ngram").alias("phrase"), F.col("fg").alias("xy_fg"),
                                F.col("bg").alias("xy_bg"))
                 .join(words, "phrase", "left")
                 .select("phrase", "xy_fg", "xy_bg",
                         *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                           for c in ("x_fg", "x_bg", "y_fg", "y_bg")]))
        scores = score_features(feats, t)
        self._produce("scores", lambda path: textio.write_scores(scores, path, self.score_shards))

    def run(self, raw_lines: DataFrame, until: str | None = None) -> DataFrame | None:
        """Runs the stages in order; with ``until`` stops after that stage and returns None."""
        if until is not None and until not in STAGE_OUTPUTS:
            raise ValueError(f"unknown stage {until!r}; stages are {', '.join(STAGES)}")
        steps = {
            "parse": lambda: self._parse(raw_lines),
            "counts": self._counts,
            "totals": self._totals,
            "word_counts": self._word_counts,
            "scores": self._scores,
        }
        for stage in STAGES:
            if self.resume and self.stage_done(stage):
                continue
            try:
                steps[stage]()
            except StageError:
                raise
            except Exception as e:
                raise StageError(f"stage {stage} failed: {e}") from e
            if stage == until:
                return None
        return textio.read_scores(self.spark, self.path("scores"))


def table_sizes(run: StagedRun) -> DataFrame:
    """(table_name, lines, fg, bg) of the five text tables of a finished run, counted as written.

    ``fg`` and ``bg`` sum the counts on a table's lines; totals and scores have none.
    """
    read = run.spark.read.text
    counted = {textio.UNIGRAM_DIR: textio.parse_count_text, textio.BIGRAM_DIR: textio.parse_count_text,
               "word_counts": textio.parse_word_count_text}
    parts = []
    for name in (textio.UNIGRAM_DIR, textio.BIGRAM_DIR, "totals", "word_counts", "scores"):
        lines = read(run.path(name))
        if name in counted:
            sizes = counted[name](lines).agg(F.count(F.lit(1)).alias("lines"), *(
                F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("fg", "bg")))
        else:
            sizes = lines.agg(F.count(F.lit(1)).alias("lines"), *(
                F.first(F.lit(None).cast("bigint")).alias(c) for c in ("fg", "bg")))
        parts.append(sizes.select(F.lit(name).alias("table_name"), "lines", "fg", "bg"))
    return reduce(DataFrame.unionByName, parts)


def run_staged(spark: SparkSession, raw_lines: DataFrame, out_dir: str,
               resume: bool = False, **kw) -> DataFrame:
    """Runs (or resumes) the staged phrase finder and returns the scores read back."""
    return StagedRun(spark, out_dir, resume=resume, **kw).run(raw_lines)

