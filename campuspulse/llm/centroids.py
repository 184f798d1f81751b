"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same ones.

Vectors are assigned by equal-average equal-variance search. Centroids are sorted by the sum of their components. A vector
starts at the centroids nearest to its own sum and goes outward. With d components, a squared distance is at least the
squared difference of the sums divided by d, plus the squared difference of the deviations. A centroid beyond the best
distance by both is passed over; one beyond it by the sums alone ends the search, since all further ones are farther
still. The others get their exact distance.

Each round sends per task one sum and count for every cluster and component, whatever the number of vectors in a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise, table
from campuspulse.llm.vectors import finite, whole_numbers

# Vectors that are compared with the centroids at a time.
STEP = 8192


class CentroidSearch:
    """Centroids in order of their component sums, with their deviations."""

    def __init__(self, centroids: np.ndarray):
        self.length = centroids.shape[1]
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.sums = sums[self.number].astype(np.float64)
        self.centroids = centroids[self.number]
        self.deviations = self._deviations(self.centroids)

    def _deviations(self, vectors: np.ndarray) -> np.ndarray:
        values = vectors.astype(np.float64)
        return np.sqrt(((values - values.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller of equally near ones, and the squared distance."""
        count = len(self.sums)
        sums, deviations = vectors.sum(axis=1).astype(np.float64), self._deviations(vectors)
        own, best = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        walls = np.concatenate([self.sums, [np.inf, -np.inf]])
        going = np.arange(len(vectors))
        for _ in range(count):
            down, up = sums[going] - walls[below[going]], walls[above[going]] - sums[going]
            place = np.where(down < up, below[going], above[going])
            below[going] -= down < up
            above[going] += down >= up
            # A little less than the true bounds, so that rounding passes over no centroid.
            apart = np.minimum(down, up) ** 2 / self.length * (1 - 1e-9)
            near = apart <= best[going]
            going, place, apart = going[near], place[near], apart[near]
            spread = (deviations[going] - self.deviations[place]) ** 2
            slack = 1e-9 * (deviations[going] + self.deviations[place]) ** 2
            close = apart + spread - slack <= best[going]
            some, place = going[close], place[close]
            distance = ((vectors[some] - self.centroids[place]) ** 2).sum(axis=1)
            number = self.number[place]
            better = (distance < best[some]) | ((distance == best[some]) & (number < own[some]))
            best[some[better]], own[some[better]] = distance[better], number[better]
            if not len(going):
                break
        return own, best


def _integers(column: pa.Array, scale: int, length: int) -> np.ndarray:
    values = whole_numbers(column, scale, length)
    if np.abs(values).max(initial=0) > (2**60 / length) ** 0.5:
        raise ValueError("components are too large for squared distances of 64 bits")
    return values.astype(np.int64)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[list[int], int]]:
    """For every cluster that has vectors the exact sum of each component, and the number of vectors."""
    search = vectors.sparkSession.sparkContext.broadcast(CentroidSearch(centroids))
    count, length = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, length), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for at in range(0, len(batch), STEP):
                rows = _integers(batch.column(0).slice(at, STEP), scale, length)
                own, _ = search.value.nearest(rows)
                for cluster in np.unique(own):
                    sums[cluster] += rows[own == cluster].sum(axis=0)
                sizes += np.bincount(own, minlength=count)
        used = np.flatnonzero(sizes)
        columns = [np.repeat(used, length), np.tile(np.arange(length), len(used)), sums[used].ravel(), np.repeat(sizes[used], length)]
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["cluster", "place", "total", "size"])

    parts = vectors.select("vector").mapInArrow(run, "cluster int, place int, total long, size long")
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    out: dict[int, tuple[list[int], int]] = {}
    for row in parts.groupBy("cluster", "place").agg(exact, F.sum("size").alias("size")).orderBy("cluster", "place").collect():
        out.setdefault(row.cluster, ([], row["size"]))[0].append(int(row.total))
    return out


def _assigned(vectors: DataFrame, centroids: np.ndarray, scale: int) -> DataFrame:
    search = vectors.sparkSession.sparkContext.broadcast(CentroidSearch(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                rows = batch.slice(at, STEP)
                own, distance = search.value.nearest(_integers(rows.column(1), scale, centroids.shape[1]))
                columns = [rows.column(0), pa.array(own, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def clusters(
    rows: DataFrame, count: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector in ``rows`` (vec_id, embedding), and the centroids.

    Vectors with exactly ``length`` components take part, none null or non-finite; each component becomes the floor of
    ``scale`` times itself. The first centroids are the vectors with the smallest hash of seed and id. In each round every
    centroid moves to the floor of its vectors' mean; one without vectors stays. Equal vectors go to one cluster, and
    rows with one id count separately. With fewer vectors than ``count`` there are fewer clusters.
    """
    usable = rows.select("vec_id", F.col("embedding").alias("vector")).filter((F.size("vector") == length) & finite("vector"))
    vectors = materialise(usable, "cluster-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(by_hash.asc_nulls_last(), "vector").limit(count).select("vector").toArrow()
    centroids = _integers(first.column("vector").combine_chunks(), scale, length) if len(first) else np.zeros((0, length), np.int64)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, (sums, size) in _sums(vectors, centroids, scale).items():
            moved[cluster] = [total // size for total in sums]
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return materialise(_assigned(vectors, centroids, scale), "clusters"), centroids


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector, squared distances summed by cluster and in all, and a digest of the centroid."""
    assigned, centroids = clusters(table(spark, root, "embeddings"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(k, own, sum(inertia.values()), digest(centroids[k])) for k, own in inertia.items() if len(centroids)]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    joined = assigned.join(F.broadcast(spark.createDataFrame(facts, schema)), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
