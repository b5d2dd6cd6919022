"""Clusters against plain k-means in whole numbers."""

import hashlib

import numpy as np

from vitrine.llm import queries
from vitrine.llm.centroids import cluster_vectors, nearest, reassign


def plain_clusters(vectors, k, rounds):
    """Lloyd's algorithm with Python integers: clusters, distances and centroids by key."""
    points = {key: [int(np.floor(64 * float(x))) for x in v] for key, v in vectors.items()}
    centroids = [points[key] for key in sorted(points, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())[:k]]

    def assign():
        apart = {key: [sum((x - y) ** 2 for x, y in zip(p, c)) for c in centroids] for key, p in points.items()}
        return {key: (d.index(min(d)), min(d)) for key, d in apart.items()}

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [points[key] for key in points if found[key][0] == j]
            if own:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def test_clusters_equal_plain_clustering(spark, tmp_path):
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(20, 64))
    rows = [(i, (centres[i % 20] + dice.normal(size=64) * 0.4).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)]  # ties
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 65), (904, [None] + [0.5] * 63), (905, [float("nan")] * 64), (906, [float("-inf")] * 64), (907, [1e300] * 64)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    for k, rounds in ((16, 3), (5, 6)):
        expected, centroids = plain_clusters(dict(rows), k, rounds)
        found = cluster_vectors(frame.repartition(3), k=k, rounds=rounds)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.rows.collect()} == expected
        assert found.centroids == centroids
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.embedding_clusters(spark, str(tmp_path))
    assert result.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    expected, centroids = plain_clusters(dict(rows), 16, 3)
    for r in result.collect():
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0] * 64), (1, [0.0] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    found = cluster_vectors(frame)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.rows.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(frame.where("false")).rows.count() == 0


def test_bounds_spare_distances_and_never_err():
    dice = np.random.default_rng(8)
    centres = dice.integers(-500, 500, (12, 8))
    points = centres[dice.integers(0, 12, 2000)] + dice.integers(-60, 60, (2000, 8))
    history = centres[None] + dice.integers(-30, 30, (1, 12, 8))
    cluster, known, since = nearest(points, history)
    for _ in range(6):
        history = np.concatenate((history, history[-1:] + dice.integers(-9, 10, (1, 12, 8))))
        computed = reassign(points, cluster, known, since, history)
        assert (cluster == nearest(points, history)[0]).all()
        assert computed < len(points) * 12 / 4
