"""Small Hadoop FileSystem helpers (existence checks and lock markers).

They go through the session's Hadoop configuration, so the same code works on
local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether a path matches the pattern."""
    fs, p = _fs_path(spark, pattern)
    return bool(fs.globStatus(p))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically creates an empty file; False when it already exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.createNewFile(p))


def remove_marker(spark: SparkSession, path: str) -> None:
    """Removes a marker file this process created (never a directory)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, False)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Removes a folder this process wrote in the same run (callers guarantee that)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match the pattern, in order of their names."""
    fs, p = _fs_path(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Renames a folder within one file system; the target must not exist yet."""
    fs, p = _fs_path(spark, source)
    _, to = _fs_path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/cohortcast/{name}-{uuid.uuid4().hex[:12]}"
