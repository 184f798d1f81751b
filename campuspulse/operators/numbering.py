"""Row numbering over a global order without funnelling every row through one task.

An unpartitioned ``row_number()`` window moves the whole input into a single task. Here the rows are range-partitioned
by the sort keys (a distributed sort), numbered inside each range partition, and shifted by the row count of the earlier
partitions. The per-partition counts form a table of (partitions x groups) rows, so only that small table is
aggregated in one place. The sort keys must form a total order (end them with a unique column) so that the numbering
is deterministic.

The sorted rows are checkpointed (to the shared ``spark.checkpoint.dir``) before they are counted and numbered. Both
branches then read the very same partitions; without it the optimizer may prune the counting branch to a different
plan whose range bounds are sampled from other input, which would shift partition boundaries between the branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuspulse.session import checkpoint_root


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by``, restarting for each value of ``partition_by``."""
    checkpoint_root(df.sparkSession)
    groups = [F.col(c) for c in partition_by]
    ordered = df.orderBy(*groups, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *partition_by).orderBy(*order_by))
    )
    counts = ordered.groupBy("_part", *partition_by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        local.join(offsets, ["_part", *partition_by], "inner")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
