"""Clustering vectors around centroids with bit planes and popcounts.

Each of a vector's 64 components becomes an integer. Bit b of all components is packed into
one 64-bit word, the vector's bit plane b. The dot product of two vectors is then a sum over
pairs of planes, 2^(a+b) * popcount(plane a AND plane b), with the sign planes negative, and
squared distances follow from dot products. All of it is exact integer arithmetic.

The packed vectors are stored once. Each round sends the centroids to the tasks and gets one
count and sum per cluster back, added up in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.session import materialize

COMPONENTS = 64
# Below this size of a component every squared distance fits a 64-bit integer.
MOST_BITS = 27
# Vectors compared with all centroids at a time, so that the counts stay in the cache.
BLOCK = 1024


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of integer vectors: (n, 64) integers to (n, planes) words, two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The integer vectors of bit planes."""
    n, planes = packed.shape
    octets = np.ascontiguousarray(packed).astype("<u8").view(np.uint8).reshape(n, planes, 8)
    bits = np.unpackbits(octets, axis=2, bitorder="little")
    values = np.zeros((n, COMPONENTS), dtype=np.int64)
    for b, weight in enumerate(plane_weights(planes)):
        values += bits[:, b] * np.int64(weight)
    return values


def plane_weights(planes: int) -> list[int]:
    return [1 << b for b in range(planes - 1)] + [-(1 << (planes - 1))]


def planes_for(largest: int) -> int:
    """Planes that hold integers from ``-largest - 1`` to ``largest``, sign included."""
    return int(largest).bit_length() + 1


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of ``a`` with all rows of ``b``, both bit planes."""
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, left in enumerate(plane_weights(a.shape[1])):
        for j, right in enumerate(plane_weights(b.shape[1])):
            total += np.bitwise_count(a[:, i, None] & b[None, :, j]) * np.int64(left * right)
    return total


def squared_norms(a: np.ndarray) -> np.ndarray:
    """Exact dot product of each row of bit planes with itself."""
    total = np.zeros(len(a), dtype=np.int64)
    weights = plane_weights(a.shape[1])
    for i, left in enumerate(weights):
        for j, right in enumerate(weights):
            total += np.bitwise_count(a[:, i] & a[:, j]) * np.int64(left * right)
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of a tie) and the squared distance to it."""
    cluster, distance = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64)
    own = squared_norms(centroids)
    for at in range(0, len(vectors), BLOCK):
        block = vectors[at : at + BLOCK]
        all_distances = own - 2 * dot_products(block, centroids)
        best = all_distances.argmin(axis=1)
        cluster[at : at + BLOCK] = best
        distance[at : at + BLOCK] = all_distances[np.arange(len(block)), best] + squared_norms(block)
    return cluster, distance


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int, kind: str) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.view(kind).reshape(rows, -1)


def packed_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, planes`` of the vectors with 64 finite components, each ``floor(scale * x)``.

    Other vectors (NULL, shorter, longer, with a NULL, NaN or infinite component) are left
    out. Components whose integers need more than 27 bits fail the job: their squared
    distances would not fit.
    """
    v = F.col(f"`{vector}`")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    whole = vectors.filter((F.size(v) == COMPONENTS) & finite).select(
        F.col(f"`{vec_id}`").alias("vec_id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("whole")
    )
    high, low = whole.agg(F.max(F.array_max("whole")), F.min(F.array_min("whole"))).first()
    planes = planes_for(max(high or 0, -1 - (low or 0)))
    if planes > MOST_BITS + 1:
        raise ValueError(f"vector components reach {max(high, -low)}, beyond 2^{MOST_BITS}; use a smaller scale")

    def packing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = pack(_matrix(batch.column("whole"), batch.num_rows, "i8"), planes)
                offsets = np.arange(0, words.size + 1, planes, dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.ascontiguousarray(words).view("i8").ravel())
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "planes"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(packing, f"vec_id {kind}, planes array<bigint>")


def _cluster_sums(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster, n, total``: size and componentwise sum of every cluster that has vectors."""
    k = len(centroids)

    def summing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("planes"), batch.num_rows, "u8")
                cluster, _ = nearest(vectors, centroids)
                order = np.argsort(cluster, kind="stable")
                found, start = np.unique(cluster[order], return_index=True)
                total[found] += np.add.reduceat(unpack(vectors[order]), start, axis=0)
                n += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(n)
        sums = pa.array(total[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used]), sums], ["cluster", "n", "total"])

    return (
        packed.select("planes")
        .mapInArrow(summing, "cluster int, n bigint, total array<bigint>")
        .groupBy("cluster")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(COMPONENTS)]).alias("total"))
    )


def clusters(packed: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """Assign packed vectors to ``k`` centroids after ``rounds`` rounds of moving them.

    Returns ``vec_id, cluster, distance`` and the final centroids. Centroids start as the
    vectors whose ids have the smallest seeded hashes (of equal ids, the smaller planes
    first); fewer than ``k`` vectors give as many clusters. In each round every vector goes
    to its nearest centroid, the smaller number of a tie, and every centroid with vectors
    moves to their mean, rounded down. Repeated rows count each time. An empty table gives
    no rows and no centroids. The driver holds ``k`` centroids, never vectors.
    """
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = packed.orderBy(place, "planes").limit(k).select("planes").collect()
    if not starts:
        return packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = unpack(np.array([r.planes for r in starts], dtype=np.int64).view(np.uint64))

    def planes() -> np.ndarray:
        return pack(centroids, planes_for(max(int(centroids.max()), -1 - int(centroids.min()))))

    for _ in range(rounds):
        for r in _cluster_sums(packed, planes()).collect():  # at most k rows
            centroids[r.cluster] = [s // r.n for s in r.total]
    final = planes()

    def assigning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column("planes"), batch.num_rows, "u8"), final)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    kind = packed.schema["vec_id"].dataType.simpleString()
    return packed.mapInArrow(assigning, f"vec_id {kind}, cluster int, distance bigint"), centroids.tolist()


def clustered_vectors(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    seed: int = 2,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256`` (see :func:`packed_vectors` and :func:`clusters`).

    The inertias add up the squared distances of the cluster and of all vectors; the digest
    is that of the final centroid's components, joined by commas.
    """
    assigned, centroids = clusters(materialize(packed_vectors(vectors, vec_id, vector, scale)), k, rounds, seed)
    assigned = materialize(assigned)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    table = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), total, d) for i, d in enumerate(digests)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    # One row per centroid.
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
