"""Embeddings grouped around centroids, in whole numbers, so that every run gives the same groups.

Components become small integers.  Each round first tabulates, for every
dimension, integer that occurs and centroid, their squared difference; the
distance of a vector to all centroids is then a sum of table entries.  Vectors
stay on the executors; what reaches the Spark driver is one sum per centroid and
dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.staging import stage

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
LARGEST = 1 << 27  # so that a squared distance over all dimensions fits a long
VECTORS_AT_ONCE = 2_048


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down to integers."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def usable_vectors(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """True for vectors of the right length whose components are all finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cluster, distance)`` of each vector; the first of equally near centroids wins."""
    values, place = np.unique(vectors, return_inverse=True)
    place = place.reshape(vectors.shape)
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for dimension in range(vectors.shape[1]):
        table = (values[:, None].astype(np.int64) - centroids[:, dimension]) ** 2
        total += table[place[:, dimension]]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(len(part), -1)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; a centroid without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors in _matrices(batches):
            cluster, _ = nearest(vectors, centroids)
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=len(centroids))
        seen = np.flatnonzero(count)
        columns = [pa.array(seen), pa.array(count[seen]), pa.array(list(total[seen]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    partial = points.mapInArrow(sums, "cluster long, n long, total array<long>")
    added = [F.sum(F.col("total")[i]).alias(f"d{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(F.sum("n").alias("n"), *added).collect():
        moved[row["cluster"]] = np.array(row[2:], np.int64) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors of another length and those that are NULL or hold NULL or non-finite
    components are left out.  The first centroids are the vectors with the
    smallest hashes of their ids (without an id: last), fewer if the table is
    smaller.  Components beyond ``LARGEST`` after scaling count as that.  Rows
    that repeat an id are separate vectors.  An empty table gives an empty
    result.
    """
    whole = vectors.filter(usable_vectors(F.col("embedding"), dimensions)).select("vec_id", whole_components(F.col("embedding")).alias("point"))
    points = stage(whole, "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in start], np.int64).reshape(len(start), dimensions)
    for _ in range(rounds if len(start) else 0):
        centroids = moved_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _matrices(batches):
            cluster, distance = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    placed = stage(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    spread = {row["cluster"]: row["total"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, total, sum(spread.values()), centroids[i].tolist()) for i, total in spread.items()]
    summary = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
