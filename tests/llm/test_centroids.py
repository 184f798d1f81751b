"""Clusters around centroids against a plain version in Python integers."""

import hashlib
import math

import numpy as np

from campuspulse.llm import centroids


def brute(rows: list, count: int, rounds: int, length: int, scale: int) -> dict:
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]]
    assign = lambda: [min((far(v, c), k) for k, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for k in range(len(centres)):
            mine = [v for (_, v), (_, cluster) in zip(kept, own, strict=True) if cluster == k]
            if mine:
                centres[k] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return {i: (k, distance) for (i, _), (distance, k) in zip(kept, assign(), strict=True)}


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 4)).astype(np.float32)
    points[100:180] = points[7]
    points[180:200] *= 50
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    odd = [None, [], [1.0], [1.0, 2.0, None, 4.0], [float("nan")] * 4, [float("inf")] * 4, [0.0] * 4, [1.0] * 5]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    for count, rounds in ((8, 10), (3, 1), (500, 2)):
        found, _ = centroids.clusters(table, count=count, rounds=rounds, length=4)
        expected = brute([r[:2] for r in rows], count, rounds, 4, 1024)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected


def test_search_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(2)
    points, vectors = rng.integers(-5, 6, (60, 3)), rng.integers(-6, 7, (2000, 3))
    own, distance = centroids.CentroidSearch(points).nearest(vectors)
    every = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.array_equal(own, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))


def test_report_of_a_table_and_of_an_empty_one(spark, tmp_path):
    rows = [(i, [float(i % 5)] * 64) for i in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    found = centroids.centroid_clusters(spark, f"{tmp_path}/some").collect()
    assert len(found) == 20 and {r.inertia for r in found} == {sum(r.distance for r in found)}
    for row in found:
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)
    zero = next(r for r in found if r.vec_id == 0)
    assert zero.centroid_sha256 == hashlib.sha256(",".join(["0"] * 64).encode()).hexdigest()
    assert not centroids.centroid_clusters(spark, f"{tmp_path}/none").count()
