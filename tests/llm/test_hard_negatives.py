"""Hard negatives against all pairs, on clustered, copied and odd vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuspulse.llm import hard_negatives


def brute(rows: list, every: int, positives: int, negatives: int, scale: int) -> set:
    good = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    best = {}
    for row in good:
        best[row[0]] = min(row, best.get(row[0], row))
    good, out = list(best.values()), set()
    for i, label, v in good:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in good if j != i)
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [(-m, j) for m, j, same in scored if not same and 30 * -minus <= 100 * -m <= 90 * -minus]
            out |= {(i, positive, rank, j, -minus, score) for rank, (score, j) in enumerate(fit[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    topics = rng.normal(size=(6, 8))
    points = np.concatenate([np.repeat(topics, 60, axis=0) + 0.3 * rng.normal(size=(360, 8)), rng.normal(size=(90, 8))])
    points[40:90] = points[3]
    points[120] = 0
    out = [(i, int(rng.integers(4)), [float(x) for x in p]) for i, p in enumerate(points.astype(np.float32))]
    out += [out[10], (10, 3, [0.5] * 8), (500, None, [1.0] * 8), (505, 1, None), (510, 1, [1.0, None] * 4)]
    return [*out, (515, 1, [float("nan")] * 8), (None, 1, [1.0] * 8), (520, 2, [1.0, 2.0]), (525, 2, []), (530, 77, [1.0] * 8)]


@pytest.mark.parametrize(("cluster_sample", "seeds", "block", "scale"), [(256, 4096, 16384, 256), (12, 30, 70, 2), (5, 1, 40, 1 << 23)])
def test_negatives_match_all_pairs(spark, rows, monkeypatch, cluster_sample, seeds, block, scale):
    monkeypatch.setattr(hard_negatives, "CLUSTER_SAMPLE", cluster_sample)
    monkeypatch.setattr(hard_negatives, "SEEDS", seeds)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 4)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, cluster string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, 3, 4, scale=scale).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute(rows, 5, 3, 4, scale)


def test_walks_end_early_among_clustered_vectors():
    import pyarrow as pa

    rng = np.random.default_rng(9)
    topics = np.repeat(np.eye(16)[:8] * 10, 2000, axis=0) + 0.2 * rng.normal(size=(16000, 16))
    table = pa.table({"vec_id": range(16000), "label": [1] * 16000, "vector": topics.tolist()})
    members = pa.table({"anchor_id": [0, 1], "label": [1, 1], "vector": topics[:2].tolist(), "low": [[0]] * 2, "high": [[1 << 40]] * 2})
    centre = hard_negatives.centres_of(topics[:2], 1)
    widest = hard_negatives._angles(np.floor(256 * topics[:2]), centre).max()
    bound = hard_negatives._bounds(np.floor(256 * topics), centre, np.array([widest]))[:, 0]
    # The components of the far three quarters of the list are broken: a walk that reaches them finds wrong neighbours.
    order = np.argsort(-bound)
    broken = topics.copy()
    broken[order[4000:]] = 1000.0
    scores = []
    for vectors in (topics, broken):
        walk = hard_negatives.Walk(table.set_column(2, "vector", [vectors.tolist()]), bound, 256, 16)
        scores.append([ids.tolist() for _, _, ids, _ in walk.best(members, 5, True)])
    assert scores[0] == scores[1]


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert not hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).count()
