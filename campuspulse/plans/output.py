"""Writing job results as tables in a run folder and reading them back (which also cuts the lineage)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder ``path`` (failing if it exists; nothing is replaced) and return the written
    table."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # An empty table may leave no file to read columns from.
    reader = df.sparkSession.read.format(fmt)
    return (reader.schema(df.schema) if fmt == "parquet" else reader).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Let ``write`` fill a new folder and make it ``path`` by one rename, unless ``path`` is there already.

    Whatever stops a run, ``path`` is absent or complete, with all of the tables that belong together. A rerun then repeats
    no rows and loses none. Unfinished folders have hidden names, which Spark's readers pass over.
    """
    if path_exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/.{name}-{uuid.uuid4().hex}"
    write(attempt)
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Another run may have been faster; its result is as good.
    if not fs.exists(target) and not fs.rename(source, target):
        raise OSError(f"could not publish {path}")


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as ``path`` unless that is there already, then read it back."""

    def write(folder: str) -> None:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)

    publish(df.sparkSession, path, write)
    return df.sparkSession.read.parquet(path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())
