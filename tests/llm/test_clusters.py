"""Centroid clusters against plain whole-number arithmetic."""

import math
import random

import numpy as np

from downledger.llm import centroid_clusters as clusters


def brute_force(vectors, centroids, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        for i in range(len(centroids)):
            members = [v for v, at in zip(vectors, own, strict=True) if at == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return [nearest(v) for v in vectors], centroids


def test_clusters_equal_brute_force(spark):
    pick = random.Random(4)
    vectors = [[pick.randint(-40, 40) for _ in range(5)] for _ in range(150)]
    vectors += [vectors[0]] * 60 + [[clusters.LARGEST] * 5, [-clusters.LARGEST] * 5]
    start = [vectors[0], vectors[0], *vectors[3:9]]  # two equal centroids: the second stays empty
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<int>")
    for rounds in (0, 1, 4):
        found, centroids = clusters.cluster_vectors(table, np.array(start, np.int64), rounds)
        expected, last = brute_force(vectors, list(start), rounds)
        assert centroids.tolist() == last
        assert [(r.distance, r.cluster) for r in found.orderBy("vec_id").collect()] == expected


def test_only_whole_finite_embeddings_count(spark):
    good, zeros = [0.999, -0.001], [0.0, 0.0]
    rows = [(1, good), (1, good), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (None, zeros), (8, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'own' as vector", "0 as cluster")
    kept = clusters.whole_vectors(table, 2).collect()
    assert sorted((r.vec_id or 0, r.vector) for r in kept) == [(0, [0, 0]), (1, [255, -1]), (1, [255, -1]), (8, [clusters.LARGEST, 0])]


def test_job_columns_and_empty_table(spark, tmp_path):
    pick = random.Random(5)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(64)]) for i in range(70)] + [(70, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    table.where("false").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    found = clusters.vector_clusters(spark, f"{tmp_path}/some").toPandas()
    assert sorted(found["vec_id"]) == list(range(70)) and set(found["cluster"]) <= set(range(40))
    assert set(found["inertia"]) == {found["distance"].sum()}
    assert all(part["cluster_inertia"].eq(part["distance"].sum()).all() for _, part in found.groupby("cluster"))
    assert clusters.vector_clusters(spark, f"{tmp_path}/none").count() == 0
