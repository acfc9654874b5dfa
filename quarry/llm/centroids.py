"""k-means clustering of embedding vectors in exact integer arithmetic.

Components become small integers, so few different values occur in each dimension. A round
tabulates the squared difference of each of these values to each centroid, one table per
dimension; the distances of a vector are then sums of table entries, without a multiplication.
Exact sums make the result independent of how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus
from quarry.session import materialize, temporary_tables

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
#: Vectors whose distances a task holds at once.
VECTORS_AT_ONCE = 4096


def to_integers(dimensions: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Usable vectors as ``floor(scale * x)``, 4 bytes per component."""
    # Beyond this a squared distance can exceed 64 bits.
    limit = min(2 ** 31, int((2 ** 63 / dimensions) ** 0.5 / 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dimensions), False))
            values = pc.list_flatten(batch["vector"]).cast(pa.float64())
            cells = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # nulls become NaN
            usable = np.isfinite(cells).all(axis=1)
            cells = np.floor(cells[usable] * scale)
            if cells.size and np.abs(cells).max() >= limit:
                raise ValueError(f"components must lie within +-{limit / scale:g}")
            cells = cells.astype("<i4")
            yield pa.record_batch({"id": batch["id"].filter(pa.array(usable)),
                                   "cells": pa.array([row.tobytes() for row in cells], pa.binary())})

    return run


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, from one lookup table per dimension."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for cells, centres in zip(vectors.T, centroids.T):
        values, place = np.unique(cells, return_inverse=True)
        table = (values[:, None].astype(np.int64) - centres[None, :]) ** 2
        total += table[place]
    return total


def nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, cluster (the smaller number of equally near ones) and distance, a block at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            block = batch.slice(start, VECTORS_AT_ONCE)
            cells = np.frombuffer(b"".join(block["cells"].to_pylist()), "<i4").reshape(-1, centroids.shape[1])
            distances = squared_distances(cells, centroids)
            cluster = distances.argmin(axis=1)
            yield block["id"], cells, cluster, distances[np.arange(len(cells)), cluster]


def cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors per cluster and the sum of each component, of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        counts = np.zeros(len(centroids), np.int64)
        for _, cells, cluster, _ in nearest(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(cells[order].astype(np.int64), first, axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        cluster, dimension = np.indices(sums.shape)
        yield pa.record_batch({"cluster": cluster.ravel().astype(np.int32), "dimension": dimension.ravel().astype(np.int32),
                               "total": sums.ravel(), "n": np.repeat(counts, sums.shape[1])})

    return run


def assign(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in nearest(batches, centroids):
            yield pa.record_batch({"id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each usable vector with its ``cluster`` and squared ``distance``, and the final centroids.

    Usable vectors have ``dimensions`` components, none null, infinite or NaN; the others are left out.
    Components become ``floor(scale * x)``. The first centroids are the vectors with the smallest hash of
    their id; ties, as between repeated rows, go by the vector itself. If there are fewer vectors than
    ``clusters``, each starts a cluster. A cluster without vectors keeps its centroid. Only the centroids
    and their sums, ``clusters`` times ``dimensions`` numbers, pass through the driver.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    cells = materialize(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(
        to_integers(dimensions, scale), f"id {id_type}, cells binary"), "integer-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = cells.orderBy(rank, "cells").limit(clusters).select("cells").collect()
    centroids = np.array([np.frombuffer(r["cells"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        sums = (cells.mapInArrow(cluster_sums(centroids), "cluster int, dimension int, total long, n long")
                .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0"))
        centroids = centroids.copy()
        for r in sums.collect():
            centroids[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return cells.mapInArrow(assign(centroids), f"id {id_type}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the spread of its cluster and of all vectors."""
    with temporary_tables(spark):
        placed, centroids = cluster_vectors(read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding"))
        placed = materialize(placed, "vector-clusters", keep=True)
    hashes = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    hashes = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.sum("distance").alias("inertia"))
    # One row per cluster.
    clusters = spread.join(F.broadcast(hashes), "cluster").crossJoin(total)
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
