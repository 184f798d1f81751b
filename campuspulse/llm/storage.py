"""Intermediate results in the shared folder, so that later steps survive the loss of the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.session import work_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{work_folder(spark, job)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(df: DataFrame, text_col: str, part_bytes: int) -> int:
    """Number of parts of about ``part_bytes`` text bytes each that ``df`` fills, at least one."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-int(total) // part_bytes))
