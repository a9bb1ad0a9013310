"""Utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List entry names matching a glob pattern. A missing directory returns an empty list."""
    fs, hadoop_pattern = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return [entry.getPath().getName() for entry in fs.globStatus(hadoop_pattern) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""

    def write_file(temp_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    write_atomically(spark, write_file, path)


def write_atomically(
    spark: SparkSession, write_fn: Callable[[str], None], path: str
) -> None:
    """Write to a hidden path with ``write_fn``, then rename it to ``path``, which must not exist."""
    temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid4().hex}"
    write_fn(temp_path)
    _move(spark, temp_path, path)


def move_to_dir(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move ``path`` into ``target_dir``, adding a random suffix to avoid name collisions."""
    _move(spark, path, f"{target_dir}/{path.rpartition('/')[2]}-{uuid4().hex[:8]}")


def delete(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strainwise-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory in the shared checkpoint directory, deleted on application exit."""
    temp_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/strainwise-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary table to truncate lineage and survive executor loss.

    Unlike a checkpoint, a Parquet table allows downstream column pruning and gives the optimizer
    the actual size instead of an estimate that compounds across iterations.
    """
    spark = rows.sparkSession
    path = f"{create_temp_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
