"""Hard negatives: for an anchor and each of its positives, the closest vectors of other labels that are not too close.

Closeness is the inner product. Anchors are clustered by direction, and each cluster shares one list of candidates. With a
the widest angle between a member and the cluster's centre, and t the angle between a candidate and the centre, no
member scores above |member| |candidate| cos(t - a). A list is sorted by this bound once. Every member walks it from the
top, keeps the best it has met, and ends as soon as the bound of all that follow is below what it has: what it found is
then certain to be exact.

A list is dealt out in blocks of bounded size, and so are the members of a cluster. Before that, every anchor looks at a
bounded sample of the candidates, so that candidates which can matter to no member of a cluster are not sent to it. If no
angles are small, as between vectors of independent noise, all candidates are sent to all clusters.

Vectors count in whole numbers: each component becomes the floor of ``scale`` times itself. Rows with a null label or id, or
with a null vector or component or one that is not finite, take no part. Of rows with one id the one with the smallest label
and vector counts. Shorter vectors are compared as if they ended in zeros. Scores that need more than 64 bits fail the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise, table
from campuspulse.llm.vectors import finite, whole_numbers

# Anchors that the cluster centres are fitted on, at most, and anchors of this sample per cluster.
SAMPLE_ANCHORS = 20_000
CLUSTER_SAMPLE = 256
# Candidates that every anchor looks at first, and the sizes of blocks of candidates and of anchors.
SEEDS = 4096
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 2048
# Candidates that a member takes from its list at a time, at first and at most.
FIRST_STEP, LAST_STEP = 256, 2048
FAR = 1 << 62


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle between each vector and each centre of length one; zero vectors are at angle zero."""
    norms = _norms(vectors)
    cosines = vectors @ centres.T / np.where(norms > 0, norms, 1)[:, None]
    return np.where(norms[:, None] > 0, np.arccos(np.clip(cosines, -1, 1)), 0)


def centres_of(vectors: np.ndarray, count: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Directions of ``count`` clusters of the vectors, or of fewer if there are not so many different vectors."""
    points = np.unique(vectors[_norms(vectors) > 0], axis=0)
    if not len(points):
        return np.eye(1, vectors.shape[1])
    points = points / _norms(points)[:, None]
    centres = points[np.random.default_rng(seed).permutation(len(points))[:count]]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        norms = _norms(sums)
        centres = np.where(norms[:, None] > 1e-9, sums / np.maximum(norms, 1e-9)[:, None], centres)
    return centres


class Walk:
    """Candidates in order of their bound, and the walks of anchors along them."""

    def __init__(self, stored: pa.Table, bound: np.ndarray, scale: int, length: int):
        order = np.argsort(-bound, kind="stable")
        self.scale, self.length, self.bound = scale, length, bound[order]
        self.ids, self.labels = (stored.column(name).to_numpy()[order] for name in ("vec_id", "label"))
        self.vectors = whole_numbers(stored.column("vector"), scale, length)[order]
        self.longest = _norms(self.vectors).max(initial=0)

    def best(self, anchors: pa.Table, k: int, same_label: bool) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(anchor's row, number of its range, ids, scores): the ``k`` best candidates with a score in each range.

        An anchor has one or more ranges, from ``low`` to ``high``. Of equal scores the smaller ids come first.
        """
        vectors, stored = whole_numbers(anchors.column("vector"), self.scale, self.length), self.vectors
        norms = _norms(vectors)
        if self.longest * norms.max(initial=0) >= 2**53:
            if self.longest * norms.max(initial=0) >= 2**63:
                raise ValueError("scores need more than 64 bits")
            vectors, stored = vectors.astype(np.int64), stored.astype(np.int64)
        ranges = anchors.column("low").combine_chunks()
        sizes = ranges.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(anchors)), sizes)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        floor = ranges.flatten().to_numpy().copy()
        high = anchors.column("high").combine_chunks().flatten().to_numpy()
        own_ids, own_labels = anchors.column("anchor_id").to_numpy(), anchors.column("label").to_numpy()
        ids = [np.empty(0, np.int64)] * len(owner)
        scores = list(ids)
        going, at, step = np.flatnonzero(floor <= high), 0, FIRST_STEP
        while at < len(self.ids):
            going = going[self.bound[at] * norms[owner[going]] >= floor[going]]
            if not len(going):
                break
            some = slice(at, at + step)
            rows, column = np.unique(owner[going], return_inverse=True)
            found = np.ascontiguousarray((stored[some] @ vectors[rows].T).T)
            near_ids, near_labels = self.ids[some], self.labels[some]
            for own, k_th in zip(going, column, strict=True):
                score = found[k_th]
                hits = np.flatnonzero((score >= floor[own]) & (score <= high[own]))
                row = owner[own]
                hits = hits[((near_labels[hits] == own_labels[row]) == same_label) & (near_ids[hits] != own_ids[row])]
                if len(hits):
                    all_ids = np.concatenate([ids[own], near_ids[hits]])
                    all_scores = np.concatenate([scores[own], score[hits].astype(np.int64)])
                    top = np.lexsort((all_ids, -all_scores))[:k]
                    ids[own], scores[own] = all_ids[top], all_scores[top]
                    if len(top) == k:
                        floor[own] = scores[own][-1]
            at, step = at + step, min(2 * step, LAST_STEP)
        return list(zip(owner, number, ids, scores, strict=True))


def _grouped(anchors: DataFrame, centres: np.ndarray, scale: int, length: int) -> DataFrame:
    """The anchors (anchor_id, label, vector) with the cluster of each and its angle to the centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(whole_numbers(batch.column("vector"), scale, length), centres)
            cluster = angles.argmin(axis=1)
            angle = angles[np.arange(len(angles)), cluster]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cluster, pa.int32()), pa.array(angle)], [*batch.schema.names, "cluster", "angle"]
            )

    return anchors.mapInArrow(run, f"{_fields(anchors)}, cluster int, angle double")


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


def _narrowed(anchors: DataFrame, seeds: pa.Table, k: int, same_label: bool, scale: int, length: int) -> DataFrame:
    """The anchors with each range's lower end raised to the k-th best score among the seeds, if these hold so many.

    ``least`` is the smallest bound that a candidate must have to matter to the anchor.
    """
    shared = anchors.sparkSession.sparkContext.broadcast(seeds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk(shared.value, np.full(len(shared.value), np.inf), scale, length)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ANCHORS):
                rows = pa.Table.from_batches([batch.slice(at, BLOCK_ANCHORS)])
                low = rows.column("low").to_pylist()
                for row, number, _, scores in walk.best(rows, k, same_label):
                    if len(scores) == k:
                        low[row][number] = int(scores[-1])
                lowest = np.array([min(own, default=FAR) for own in low], np.float64)
                norms = _norms(whole_numbers(rows.column("vector"), scale, length))
                with np.errstate(divide="ignore", invalid="ignore"):
                    least = np.where(norms > 0, lowest / norms, np.where(lowest > 0, np.inf, -np.inf))
                changed = rows.set_column(rows.schema.get_field_index("low"), "low", pa.array(low, pa.list_(pa.int64())))
                yield from changed.append_column("least", pa.array(least)).to_batches()

    return anchors.mapInArrow(run, f"{_fields(anchors)}, least double")


def _bounds(vectors: np.ndarray, centres: np.ndarray, widest: np.ndarray) -> np.ndarray:
    """For each vector and cluster the highest score that a member of length one can have, and a little for rounding."""
    apart = np.maximum(_angles(vectors, centres) - widest - 1e-6, 0)
    return _norms(vectors)[:, None] * (np.cos(apart) + 1e-9)


def _listed(stored: DataFrame, centres: np.ndarray, widest: np.ndarray, least: np.ndarray, scale: int, length: int, whole: bool = True) -> DataFrame:
    """(cluster, bound) of every candidate that matters to some cluster, for each of these, and the candidate if ``whole``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = _bounds(whole_numbers(batch.column("vector"), scale, length), centres, widest)
            row, cluster = np.nonzero(bounds >= least)
            more = batch.take(pa.array(row)).columns if whole else []
            names = batch.schema.names if whole else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster, pa.int32()), pa.array(bounds[row, cluster]), *more], ["cluster", "bound", *names]
            )

    return stored.mapInArrow(run, "cluster int, bound double" + (f", {_fields(stored)}" if whole else ""))


def _walked(anchors: pa.Table, stored: pa.Table, k: int, same_label: bool, scale: int, length: int) -> pa.Table:
    found = []
    if len(anchors) and len(stored):
        found = Walk(stored, stored.column("bound").to_numpy(), scale, length).best(anchors, k, same_label)
    sizes = [len(ids) for _, _, ids, _ in found]
    numbers = lambda values: np.fromiter(values, np.int64, len(found)).repeat(sizes)
    together = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return pa.table(
        {
            "anchor_id": pa.array(anchors.column("anchor_id").to_numpy()[numbers(row for row, *_ in found)], pa.int64()),
            "number": pa.array(numbers(number for _, number, *_ in found), pa.int32()),
            "vec_id": pa.array(together(ids for _, _, ids, _ in found)),
            "score": pa.array(together(scores for *_, scores in found)),
        }
    )


def _dealt(rows: DataFrame, key: str, mine: str, own: Column, other: str, others: Column) -> DataFrame:
    """Rows of each cluster in ``own`` blocks by their key, once for each of the ``others`` of the other side."""
    block = F.pmod(F.xxhash64(key), own).cast("int").alias(mine)
    return rows.select("*", block, F.explode(F.sequence(F.lit(0), others - 1)).alias(other))


def best_in_ranges(
    anchors: DataFrame, stored: DataFrame, seeds: pa.Table, centres: np.ndarray, k: int, same_label: bool, scale: int, length: int
) -> DataFrame:
    """(anchor_id, number, rank, vec_id, score): the ``k`` best candidates in each of an anchor's ranges of scores.

    ``anchors`` has anchor_id, label, vector, low, high, cluster and angle.
    """
    narrowed = materialise(_narrowed(anchors, seeds, k, same_label, scale, length), "anchors-with-ranges")
    facts = narrowed.groupBy("cluster").agg(F.max("angle").alias("widest"), F.min("least").alias("least"), F.count("*").alias("size"))
    widest, least, parts = np.zeros(len(centres)), np.full(len(centres), np.inf), [1] * len(centres)
    for row in facts.collect():
        widest[row.cluster], least[row.cluster], parts[row.cluster] = row.widest, row.least, -(-row["size"] // BLOCK_ANCHORS)
    sizes = _listed(stored, centres, widest, least, scale, length, whole=False).groupBy("cluster").count().collect()
    blocks = [1] * len(centres)
    for row in sizes:
        blocks[row.cluster] = -(-row["count"] // BLOCK_ROWS)
    of_cluster = lambda counts: F.element_at(F.array(*map(F.lit, counts)), F.col("cluster") + 1)
    lists = _listed(stored, centres, widest, least, scale, length)
    key = ["cluster", "part", "block"]
    found = (
        _dealt(narrowed, "anchor_id", "part", of_cluster(parts), "block", of_cluster(blocks))
        .groupBy(*key)
        .cogroup(_dealt(lists, "vec_id", "block", of_cluster(blocks), "part", of_cluster(parts)).groupBy(*key))
        .applyInArrow(
            partial(_walked, k=k, same_label=same_label, scale=scale, length=length),
            "anchor_id long, number int, vec_id long, score long",
        )
    )
    best = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _hundredths(value: Column) -> Column:
    """The floor of a hundredth, in whole numbers."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def _one_row_per_id(rows: DataFrame) -> DataFrame:
    """Only rows with a repeated id are sent around, to choose among them."""
    repeated = materialise(rows.groupBy("vec_id").count().filter("count > 1").select("vec_id"), "repeated-vector-ids")
    smallest = F.min(F.struct("label", "vector")).alias("row")
    chosen = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(smallest).select("vec_id", "row.*")
    return rows.join(repeated, "vec_id", "left_anti").unionByName(chosen)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``rows`` (vec_id, label, embedding).

    ``is_anchor`` is a condition on vec_id and label. An anchor's positives are its best other rows of the same label.
    Negatives have other labels and between ``percent`` of the positive's score; the best come first, ties by id.
    """
    usable = rows.select("vec_id", "label", F.col("embedding").alias("vector"))
    usable = usable.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
    stored = materialise(_one_row_per_id(usable), "labelled-vectors")
    length = stored.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = lambda df, most: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow()
    anchors = stored.filter(is_anchor)
    fitted = whole_numbers(sample(anchors, SAMPLE_ANCHORS).column("vector"), scale, length)
    centres = centres_of(fitted, -(-len(fitted) // CLUSTER_SAMPLE))
    anchors = materialise(_grouped(anchors.withColumnRenamed("vec_id", "anchor_id"), centres, scale, length), "anchors")
    search = partial(best_in_ranges, stored=stored, seeds=sample(stored, SEEDS), centres=centres, scale=scale, length=length)

    everything = anchors.withColumn("low", F.array(F.lit(-FAR))).withColumn("high", F.array(F.lit(FAR)))
    near = materialise(search(everything, k=positives, same_label=True), "positives")
    chosen = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    pairs = near.groupBy("anchor_id").agg(chosen.alias("positives"))
    below = lambda percent: F.transform("positives", lambda p: _hundredths(percent * p.score))
    above = lambda percent: F.transform("positives", lambda p: -_hundredths(-percent * p.score))
    ranges = anchors.join(pairs.select("anchor_id", above(percent[0]).alias("low"), below(percent[1]).alias("high")), "anchor_id")
    far = search(ranges, k=negatives, same_label=False)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    joined = far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(named, ["anchor_id", "number"])
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Ten negatives for each of the five positives of every vector whose id is divisible by 100.

    Every seventh vector counts under the next label, as if it had been labelled by mistake.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, root, "embeddings").withColumn("label", label)
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
