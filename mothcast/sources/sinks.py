"""Folders that jobs write to: the shared checkpoint folder, staged results and stored models."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end, so those of a job's steps don't add up on disk."""
    option = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(option, "false")
    spark.conf.set(option, "true")
    try:
        yield
    finally:
        spark.conf.set(option, before)


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from
    the sources) and keeps later plans small.
    """
    root = require_checkpoint_dir(df.sparkSession)
    path = f"{root.rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and its path class."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever store ``path`` names."""
    files, to_path = file_system(spark, path)
    return files.exists(to_path(path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, not a folder of files."""
    files, to_path = file_system(spark, path)
    return files.exists(to_path(path)) and files.getFileStatus(to_path(path)).isFile()


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, which either happens as a whole or not at all."""
    files, to_path = file_system(spark, source)
    files.mkdirs(to_path(target).getParent())
    if not files.rename(to_path(source), to_path(target)):
        raise OSError(f"could not move {source} to {target}")


def put_in_place(spark: SparkSession, ready: str, path: str) -> None:
    """Let the complete folder ``ready``, from ``<path>.next``, take the place of ``path`` by renaming.

    What was there stays as a folder in ``<path>.replaced``, for its owner to keep or delete.
    """
    if path_exists(spark, path):
        _move(spark, path, f"{path}.replaced/{ready.rsplit('/', 1)[1]}")
    _move(spark, ready, path)
    spark.catalog.refreshByPath(path)
