"""Session settings and shared-storage helpers.

Jobs in this package never pick a machine-local folder on their own: anything they
materialise (checkpoints, staged outputs, scratch tables) goes below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured sizes and splits
# skewed join partitions; RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "phraselab") -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: on a cluster a local temporary folder would lose
    data with its executor, so the caller must configure shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/phraselab/{name}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Queries built inside give up their shuffle files as soon as they end.

    For queries whose result is stored: nothing reads their shuffles again, and a long job would
    otherwise hold those of all its steps on the local disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int, exactly: bool = False):
    """Queries run inside deal their shuffles over at least, or ``exactly``, ``tasks`` tasks.

    A set number of tasks would each hold more as the input grows.
    """
    before = spark.conf.get(SHUFFLE_TASKS)
    spark.conf.set(SHUFFLE_TASKS, tasks if exactly else max(int(before), tasks))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_TASKS, before)


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` to the checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df, name: str, partition_by: list[str] | None = None, schema: str | None = None):
    """Writes ``df`` as Parquet to a fresh folder of the checkpoint root and reads it back.

    Cuts lineage like a checkpoint, but the copy is columnar and compressed, and readers
    get file statistics and partition pruning (for example only the word partition of a
    count table partitioned by class).
    """
    path = new_run_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    reader = df.sparkSession.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*df.columns)
