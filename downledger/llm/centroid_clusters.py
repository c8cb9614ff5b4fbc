"""Centroid clustering of integer vectors with an incrementally kept distance matrix.

Vectors are turned into whole numbers, so every sum is exact and results do not
depend on the order of the work.  Beside each vector its dot products with all
centroids are kept.  When a round moves the centroids, a dot product changes by the
vector's components times the centroid's steps, so only components in which a
centroid really moved are multiplied; the nearest centroid then follows from the dot
products and the squared lengths.  Centroids start from zero, which makes the first
round a move like any other.

Each round adds up one row of sums per cluster and task.  Only the centroids pass
through the driver.  The rounds' tables are persisted on the executors and can be
computed again from the vectors and the centroids' moves when an executor is lost.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downledger.llm.texts import spooled

COMPONENTS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 40, 5, 256, 2
#: Scaled components beyond this are set to it, which keeps all distances within 64 bits.
LARGEST = 1 << 26

_STATE = "vec_id long, vector array<int>, dots array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` of the rows whose ``embedding`` has ``components`` finite numbers, as ``floor(scale * x)``."""
    numbers = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") == components) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))).cast("int")

    return vectors.where(usable).select("vec_id", F.transform(numbers, whole).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with its dot products brought from the centroids ``before`` to ``after``, and the nearest of them."""
    steps = [(np.flatnonzero(step), step[step != 0]) for step in after - before]
    lengths = (after**2).sum(1)

    def update(batches):
        for batch in batches:
            vectors, dots = _matrix(batch.column(1)), _matrix(batch.column(2)).copy()
            for centroid, (at, step) in enumerate(steps):
                if len(at):
                    dots[:, centroid] += vectors[:, at] @ step
            apart = lengths - 2 * dots
            nearest = apart.argmin(1)  # the first of equally near ones
            distance = apart[np.arange(len(apart)), nearest] + (vectors**2).sum(1)
            columns = [batch.column(0), batch.column(1), _lists(dots, pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "dots", "cluster", "distance"])

    return state.select("vec_id", "vector", "dots").mapInArrow(update, _STATE)


def _centres(state: DataFrame, last: np.ndarray) -> np.ndarray:
    """Floor of the mean vector of each cluster; an empty one keeps its last centroid."""
    sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"s{i}") for i in range(last.shape[1])]
    centres = last.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        centres[row.cluster] = [total // row.n for total in row[2:]]
    return centres


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every row of ``vectors``, and the final centroids.

    ``vectors`` holds ``vec_id`` and ``vector`` (whole numbers, all of the
    centroids' length).  Each round assigns every vector to the nearest centroid
    (squared Euclidean distance, ties to the smaller number) and replaces the
    non-empty ones by the floor of their vectors' mean; then all vectors are
    assigned once more.  Repeated rows and ids are vectors of their own.
    """
    zero = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state, before, kept = vectors.select("vec_id", "vector", zero.alias("dots")), np.zeros_like(centroids), None
    for _ in range(rounds):
        state = _moved(state, before, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        before, centroids = centroids, _centres(state, centroids)
        if kept is not None:
            kept.unpersist()
        kept = state
    result = spooled(_moved(state, before, centroids).select("vec_id", "cluster", "distance"))
    if kept is not None:
        kept.unpersist()
    return result, centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, its squared distance, both inertias and a digest of its centroid.

    Embeddings of another length, or with a null, infinite or undefined
    component, are left out; without any usable one the result is empty.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = whole_vectors(embeddings)
    start = first_centroids(vectors)
    if not len(start):
        start = np.zeros((1, COMPONENTS), np.int64)
    assigned, centroids = cluster_vectors(vectors, start)
    inertias = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = [(i, inertias.get(i, 0), sum(inertias.values()), digest) for i, digest in enumerate(digests)]
    # one row per centroid
    table = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
