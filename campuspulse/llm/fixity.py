"""Fixity audit of archived records: Merkle trees over ordered offset ranges, compared from the roots down.

An archive file is a sequence of records, each at its byte offset. Every record is hashed; records whose offsets fall in
one range of ``range_bytes`` form a leaf, ``fanout`` neighbouring nodes form a node of the next level, and so on up to
one root per file. Two replicas are compared at their roots first; only below nodes that differ are the children looked
at, so a small damage touches one path of a tree and no other record is compared.

A record that one replica lacks, or has at another offset, differs there. Null payloads are hashed as such and differ
from empty ones. Of several records at one offset all count, in the order of their hashes. Rows without a file or an
offset belong to no tree and are not compared. Files that only one replica has differ as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise

RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, digest) from records (file, offset, uri, payload): SHA-256 over the address and the payload."""
    part = lambda name: F.coalesce(F.sha2(F.col(name).cast("binary"), 256), F.lit("null"))
    hashed = records.filter("file IS NOT NULL AND offset IS NOT NULL")
    return hashed.select("file", F.col("offset").cast("long"), F.sha2(F.concat(part("uri"), part("payload")), 256).alias("digest"))


def _joined(order: str) -> Column:
    """SHA-256 over the digests of a group in ``order``."""
    listed = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.concat_ws(",", F.transform(listed, lambda x: F.concat_ws(":", x[order], x.digest))), 256)


def tree(hashes: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> list[DataFrame]:
    """The nodes (file, node, digest) of each level, leaves first and roots last."""
    leaf = F.floor(F.col("offset") / range_bytes).cast("long")
    nodes = [materialise(hashes.groupBy("file", leaf.alias("node")).agg(_joined("offset").alias("digest")), "fixity")]
    for _ in range(levels):
        parent = F.floor(F.col("node") / fanout).cast("long")
        above = nodes[-1].withColumn("parent", parent).groupBy("file", "parent").agg(_joined("node").alias("digest"))
        nodes.append(materialise(above.withColumnRenamed("parent", "node"), "fixity"))
    return nodes


def _differing(ours: DataFrame, theirs: DataFrame, key: str) -> DataFrame:
    """(file, ``key``, ours, theirs) where the digests differ or one side has none."""
    a = ours.select("file", key, F.col("digest").alias("ours"))
    b = theirs.select("file", key, F.col("digest").alias("theirs"))
    return a.join(b, ["file", key], "full_outer").filter(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(ours: DataFrame, theirs: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """(file, offset, problem) for every record that differs: ``changed``, ``missing`` in theirs or ``extra`` there."""
    left = materialise(record_hashes(ours), "fixity")
    right = materialise(record_hashes(theirs), "fixity")
    last = max((df.agg(F.max("offset")).first()[0] or 0) for df in (left, right)) // range_bytes
    levels = 0
    while last:
        last, levels = last // fanout, levels + 1
    mine, other = (tree(df, levels, range_bytes, fanout) for df in (left, right))
    suspect = _differing(mine[-1], other[-1], "node").select("file", "node")
    for a, b in zip(mine[-2::-1], other[-2::-1], strict=True):
        below = suspect.withColumnRenamed("node", "parent")
        under = lambda df, below=below: df.withColumn("parent", F.floor(F.col("node") / fanout).cast("long")).join(
            below, ["file", "parent"], "left_semi"
        )
        suspect = materialise(_differing(under(a), under(b), "node").select("file", "node"), "fixity")
    inside = lambda df: df.withColumn("node", F.floor(F.col("offset") / range_bytes).cast("long")).join(
        suspect, ["file", "node"], "left_semi"
    )
    together = lambda df: inside(df).groupBy("file", "offset").agg(
        F.concat_ws(",", F.array_sort(F.collect_list("digest"))).alias("digest")
    )
    found = _differing(together(left), together(right), "offset")
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return found.select("file", "offset", problem.alias("problem"))
