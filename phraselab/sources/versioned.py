"""Tables kept as immutable, logged versions in one folder.

A batch writes a new version and only afterwards records its batch id in the table's
log. A batch id already in the log is skipped: replaying a batch (a retried micro-batch,
a re-run job) changes nothing. A version that was written but never logged (a crash
between the two steps) is simply ignored by readers.

* :class:`AdditiveTable` adds a batch's values key by key to the current version, so a
  key is never duplicated;
* :class:`SnapshotTable` replaces the whole content per batch.

Each version is a full copy; a table format with an in-place MERGE would touch only the
files holding changed keys. Versions this object wrote are removed once ``keep`` newer ones
exist, so a long-running stream does not accumulate copies. The log keeps every batch id for
ever, a few bytes each: a batch replayed at any later time is still skipped. Versions written
by earlier runs are left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from phraselab.operators.counting import checked_sum
from phraselab.sources import fs

LOG_SCHEMA = "batch_id string, version bigint, folder string"


class VersionedTable:
    """Logged, immutable versions of one table in ``path``."""
    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = max(keep, 1)
        self._written: list[str] = []

    def _log(self) -> list:
        log_dir = f"{self.path}/_batches"
        if not fs.exists(self.spark, log_dir):
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(f"{log_dir}/*/part-*").collect()

    def merged_batches(self) -> set[str]:
        return {r.batch_id for r in self._log()}

    @staticmethod
    def _latest(log: list):
        return max(log, key=lambda r: r.version) if log else None

    def _read(self, entry) -> DataFrame:
        if entry is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(entry.folder)

    def current(self) -> DataFrame:
        return self._read(self._latest(self._log()))

    def _commit(self, batch_id: str, build) -> bool:
        """Writes ``build(current)`` as the next version unless ``batch_id`` is logged."""
        log = self._log()
        if batch_id in {r.batch_id for r in log}:
            return False
        latest = self._latest(log)
        version = (latest.version if latest else 0) + 1
        tag = uuid.uuid4().hex[:8]
        folder = f"{self.path}/version-{version:06d}-{tag}"
        build(self._read(latest)).write.mode("errorifexists").parquet(folder)
        log_entry = f"{self.path}/_batches/{version:06d}-{tag}"
        (self.spark.createDataFrame([(batch_id, version, folder)], LOG_SCHEMA)
         .coalesce(1).write.mode("errorifexists").json(log_entry))
        self._written.append(folder)
        while len(self._written) > self.keep:
            fs.remove_own(self.spark, self._written.pop(0))
        return True


class AdditiveTable(VersionedTable):
    """Counters keyed by ``keys``; each batch's ``values`` are added key by key."""
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 values: Sequence[str], schema: str, keep: int = 2):
        super().__init__(spark, path, schema, keep)
        self.keys = list(keys)
        self.values = list(values)

    def merge(self, batch: DataFrame, batch_id: str, derive=None) -> bool:
        """Adds a batch's values key by key; returns False when the batch was merged before.

        ``derive`` maps the re-aggregated frame to the stored columns (for columns that
        follow from the key).
        """
        cols = self.keys + self.values

        def build(current: DataFrame) -> DataFrame:
            merged = (current.select(*cols).unionByName(batch.select(*cols))
                      .groupBy(*self.keys)
                      .agg(*[checked_sum(F.col(v), v).alias(v) for v in self.values]))
            return derive(merged) if derive is not None else merged
        return self._commit(batch_id, build)


class SnapshotTable(VersionedTable):
    """A table whose whole content is replaced by each batch."""
    def replace(self, snapshot: DataFrame, batch_id: str) -> bool:
        """Stores ``snapshot`` as the table's content; False when the batch was seen."""
        return self._commit(batch_id, lambda current: snapshot)
