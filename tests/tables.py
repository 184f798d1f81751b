"""Small hand-made table folders for edge-case tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from campuspulse.sources.schemas import SCHEMAS


def write_tables(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write each table (missing ones empty, missing columns null) under a fresh folder; return the folder."""
    root = tempfile.mkdtemp(prefix="campuspulse-tables-")
    for name, schema in SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def ms(moment: dt.datetime) -> int:
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
