"""Folder checks on any Hadoop-compatible filesystem (local, HDFS, object stores).

Jobs never delete a folder they did not create in the same run; :func:`remove_own` is
only called on folders the caller wrote itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: the folder holds ``_SUCCESS``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def siblings(spark: SparkSession, path: str) -> list[str]:
    """Paths next to ``path`` whose names start with its name (retry attempts), sorted."""
    fs, p = _fs_and_path(spark, path)
    parent = p.getParent()
    if not fs.exists(parent):
        return []
    name = p.getName()
    out = [s.getPath().toString() for s in fs.listStatus(parent)
           if s.getPath().getName().startswith(name + ".retry-")]
    return sorted(out)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Gives a folder that this process wrote its final name, which must be free."""
    fs, p = _fs_and_path(spark, path)
    if not fs.rename(p, _fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process wrote earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
