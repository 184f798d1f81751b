"""Table scans over a folder holding one Parquet dataset per table (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.sources.schemas import REQUIRED, SCHEMAS


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one platform table with its declared schema.

    The schema is fixed rather than inferred, so column pruning and filter pushdown reach the Parquet reader and a
    file with drifting types fails loudly instead of changing results.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key`` for tables whose repeated rows are identical copies.

    Select the needed columns *before* calling this: the shuffle then carries only those columns.
    """
    return df.dropDuplicates([key])


def split_valid(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by the table's required columns."""
    required = REQUIRED.get(table, ())
    if not required:
        return df, df.limit(0)
    ok = F.lit(True)
    for col in required:
        ok = ok & F.col(col).isNotNull()
    return df.filter(ok), df.filter(~ok)


class Tables:
    """Lazy access to the tables of one deployment folder.

    ``responses`` and ``answers`` are the copy-free views used by every report: a repeated id counts once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return table_scan(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.root, name)

    def responses(self, *cols: str) -> DataFrame:
        """Distinct responses (one per id), restricted to ``cols`` (plus ``id``) when given."""
        df = self.table("survey_response")
        if cols:
            df = df.select("id", *[c for c in cols if c != "id"])
        return distinct_by_id(df)

    def answers(self, *cols: str) -> DataFrame:
        """Distinct answers (one per id), restricted to ``cols`` (plus ``id``) when given."""
        df = self.table("prompt_response")
        if cols:
            df = df.select("id", *[c for c in cols if c != "id"])
        return distinct_by_id(df)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    name: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a platform table straight from the server's database, split into ``partitions`` parallel range reads on
    ``id`` between ``lower_id`` and ``upper_id`` (bounds only shape the ranges; no row is dropped), then cast to the
    declared schema."""
    df = spark.read.jdbc(
        url, name, column="id", lowerBound=lower_id, upperBound=upper_id, numPartitions=partitions,
        properties=properties or {},
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
