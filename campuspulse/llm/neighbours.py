"""Approximate nearest neighbours by cosine, from balanced posting lists around centroids.

Centroids come from a bounded sample of the vectors; clusters that are too large are split until the lists are balanced.
The centroids are linked into a neighbourhood graph that every task holds in memory. Every vector is put into the list
of its nearest centroid, and vectors near a boundary also into the lists of others that are almost as near. A query
searches the graph for the nearest lists that together hold as many other vectors as it wants, and reads all lists whose
centroids are within a distance ratio of the last of these. A vector that is alone in its list, or in one of few, so
finds its neighbours in the lists around. Lists are dealt into blocks of bounded size, and so are the queries that read
them.

Scores are cosines of the original vectors in double precision; ties go to the smaller id. Vectors that are null or zero or
hold null or non-finite components take no part; shorter ones count as if they ended in zeros. Of equal vectors in a block only
those with the smallest ids can be among the nearest, so copies add no work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise, table

# Vectors that centroids are fitted on, at most, and vectors of the sample per centroid.
SAMPLE_ROWS = 20_000
LIST_SAMPLE = 64
# Links of each centroid in the graph, and centroids kept while searching it.
LINKS = 16
JOIN_BEAM = 16
READ_BEAM = 512
# A vector joins lists whose centroid is at most so many times as far as the nearest, and a query reads lists whose
# centroid is at most so many times as far as the nearest ones that hold enough vectors.
JOIN_RATIO = 1.05
READ_RATIO = 1.5
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, their nearest neighbours among each other, the numbers of their lists and how many vectors these hold."""

    centroids: np.ndarray
    links: np.ndarray
    lists: np.ndarray
    held: np.ndarray

    def search(self, vectors: np.ndarray, beam: int = JOIN_BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroids of each unit vector and their distances, nearest first: a beam search over the graph."""
        size, beam = len(self.centroids), min(beam, len(self.centroids))
        ids = np.tile(np.linspace(0, size - 1, beam).astype(np.int64), (len(vectors), 1))
        best = None
        while True:
            near = np.concatenate([ids, self.links[ids[:, : max(8, beam // 4)]].reshape(len(vectors), -1)], axis=1)
            near.sort(axis=1)
            gaps = 2 - 2 * np.einsum("qcd,qd->qc", self.centroids[near], vectors)
            gaps[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
            ids = np.take_along_axis(near, order, axis=1)
            gaps = np.take_along_axis(gaps, order, axis=1)
            if best is not None and np.array_equal(ids, best):
                return ids, np.sqrt(np.maximum(gaps, 0))
            best = ids


def linked(centroids: np.ndarray, lists: np.ndarray | None = None, held: np.ndarray | None = None) -> CentroidGraph:
    """The graph of the centroids; without ``lists`` and ``held`` they are numbered and hold one vector each."""
    links = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, : LINKS + 1]
    size = len(centroids)
    return CentroidGraph(centroids, links, np.arange(size) if lists is None else lists, np.ones(size, np.int64) if held is None else held)


def _means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Cluster number of each unit vector after a few rounds of spherical k-means."""
    centres = points[rng.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return (points @ centres.T).argmax(axis=1)


def build_graph(sample: np.ndarray, list_sample: int = LIST_SAMPLE, seed: int = 7) -> CentroidGraph:
    """Balanced centroids of the sample and their nearest neighbours among each other."""
    rng = np.random.default_rng(seed)
    points = unit(np.unique(sample, axis=0)).astype(np.float32)
    waiting, centroids = [points], []
    while waiting:
        part = waiting.pop()
        if len(part) > 2 * list_sample:
            own = _means(part, min(16, -(-len(part) // list_sample)), rng)
            if np.bincount(own).max() < len(part):
                waiting += [part[own == k] for k in np.unique(own)]
                continue
        centre = part.sum(axis=0, keepdims=True)
        centroids.append(unit(centre if np.linalg.norm(centre) > 0 else part[:1])[0])
    return linked(np.array(centroids, np.float32))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_sizes(graph: CentroidGraph, posted: DataFrame) -> CentroidGraph:
    """The graph of the lists that are nearest to some vector, with the number of these vectors.

    Every vec_id counts in one list only, so lists hold together at least as many as their numbers add up to.
    """
    nearest_list = posted.filter("place = 0").groupBy("vec_id").agg(F.min("list").alias("list"))
    sizes = nearest_list.groupBy("list").count().orderBy("list").toArrow()
    lists = sizes.column("list").to_numpy()
    return linked(graph.centroids[lists], lists, sizes.column("count").to_numpy()) if len(lists) else graph


def lists_of(vectors: DataFrame, graph: CentroidGraph, ratio: float, beam: int, least: int = 1) -> DataFrame:
    """(list, place, vec_id, vector): every vector once for each list within the distance ratio, from place 0.

    The ratio is to the distance at which the nearest lists together hold ``least`` vectors, or all that there are.
    """
    beam = max(beam, least)
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(8, 4096 // beam)
            for start in range(0, len(batch), step):
                rows = batch.slice(start, step)
                ids, gaps = shared.value.search(unit(_matrix(rows.column(1)).astype(np.float64)).astype(np.float32), beam)
                held = shared.value.held[ids].cumsum(axis=1)
                enough = (held >= np.minimum(least, held[:, -1:])).argmax(axis=1)[:, None]
                row, place = np.nonzero(gaps <= ratio * np.take_along_axis(gaps, enough, axis=1) + 1e-6)
                taken = rows.take(pa.array(row))
                lists = pa.array(shared.value.lists[ids[row, place]], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [lists, pa.array(place, pa.int32()), taken.column(0), taken.column(1)], ["list", "place", "vec_id", "vector"]
                )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"list int, place int, vec_id long, vector {kind}")


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.select("vec_id", F.col("embedding").alias("vector")).filter("vec_id IS NOT NULL AND size(vector) > 0")
    good = good.filter(finite & F.exists("vector", lambda x: x != 0))
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = good.schema["vector"].dataType.elementType
    zeros = F.array_repeat(F.lit(0).cast(kind), longest - F.size("vector"))
    return good.withColumn("vector", F.when(F.size("vector") < longest, F.concat("vector", zeros)).otherwise(F.col("vector")))


def _nearest(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of a block for each query, by exact cosine."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(stored):
        ids, vectors = stored.column("vec_id").to_numpy(), _matrix(stored.column("vector"))
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        place = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        ids, vectors = ids[place <= k], vectors[place <= k].astype(np.float64)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        asked, own = queries.column("vec_id").to_numpy(), _matrix(queries.column("vector")).astype(np.float64)
        for query, vector in zip(asked, own, strict=True):
            rough = np.where(ids == query, -np.inf, vectors @ vector / norms)
            floor = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            near = np.flatnonzero((rough >= floor - 1e-9) & (ids != query))
            exact = np.einsum("ij,j->i", vectors[near], vector) / (norms[near] * np.sqrt(np.einsum("i,i->", vector, vector)))
            top = np.lexsort((ids[near], -exact))[:k]
            out["query_id"].append(np.full(len(top), query))
            out["vec_id"].append(ids[near][top])
            out["score"].append(exact[top])
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(np.concatenate([[], *parts]), kinds[name], safe=False) for name, parts in out.items()})


def _in_blocks(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Deal the rows of each list into their own blocks, once for every block of the other side."""
    placed = rows.join(F.broadcast(sizes), "list")
    mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
    return placed.select("list", "vec_id", "vector", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))


def nearest(
    rows: DataFrame, queries: DataFrame, k: int = 5, read_ratio: float = READ_RATIO, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query but itself, from rank 1.

    Both tables have vec_id and embedding. The number of lists is at most ``sample_rows``, so their sizes are broadcast.
    """
    stored = usable(rows)
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    graph = build_graph(_matrix(sample.column("vector"))) if len(sample) else linked(np.zeros((1, 1), np.float32))
    posted = materialise(lists_of(stored, graph, JOIN_RATIO, JOIN_BEAM), "posting-lists")
    # One more than wanted, as a query may be among the vectors itself.
    reading = lists_of(usable(queries), with_sizes(graph, posted), read_ratio, READ_BEAM, least=k + 1)
    asked = materialise(reading, "posting-list-queries")
    blocks = lambda df, size, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    sizes = materialise(blocks(posted, BLOCK_ROWS, "vectors").join(blocks(asked, BLOCK_QUERIES, "queries"), "list"), "posting-list-sizes")
    key = ["list", "vectors", "queries"]
    found = (
        _in_blocks(asked, sizes, "queries", "vectors")
        .groupBy(*key)
        .cogroup(_in_blocks(posted, sizes, "vectors", "queries").groupBy(*key))
        .applyInArrow(partial(_nearest, k=k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every vector whose id is divisible by 50."""
    rows = table(spark, root, "embeddings")
    return nearest(rows, rows.filter("vec_id % 50 = 0"), k=5)
