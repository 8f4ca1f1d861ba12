"""Clusters of vectors around centroids, by equal-average equal-variance search.

Components are integers, so sums, means and distances are exact and the result
does not depend on how the table is partitioned. Centroids are sorted by the
mean of their components. A vector scans outwards from its own mean: once the
gap between the means alone exceeds the best distance, no further centroid can
be nearer; a centroid whose deviation around its mean differs too much is passed
over; the rest are compared component by component. Each round reads the table
once and sends one row per task and centroid to the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed

SCALE = 256  # steps of a component between two whole numbers


def scaled(values: np.ndarray) -> np.ndarray:
    """Rows of components as the integers ``floor(256 * x)``.

    Components so large that a squared distance could leave 64 bits are held at
    the largest size that can't.
    """
    most = isqrt((1 << 63) // (4 * values.shape[1])) - 1
    return np.floor(values.astype(np.float64) * SCALE).clip(-most, most).astype(np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid and its squared distance; the smaller number wins a tie."""
    n, size = points.shape
    sums, point_sums = centroids.sum(axis=1), points.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order].astype(float)
    spread = np.linalg.norm(centroids[order] - sums[:, None] / size, axis=1)
    point_spread = np.linalg.norm(points - point_sums[:, None] / size, axis=1)
    # An infinite mean on either side ends the scan there.
    fence = np.concatenate(([-np.inf], sums, [np.inf]))
    right = np.searchsorted(sums, point_sums) + 1
    left = right - 1
    found, best = np.full(n, len(centroids)), np.full(n, np.iinfo(np.int64).max)
    open_ = np.arange(n)
    while len(open_):
        down, up = point_sums[open_] - fence[left[open_]], fence[right[open_]] - point_sums[open_]
        gap = np.minimum(down, up)
        # Bounds are a little lower than computed, for rounding.
        near = gap * gap / size * (1 - 1e-9) - 1 <= best[open_]
        near &= np.isfinite(gap)
        open_, gap, below = open_[near], gap[near], (down <= up)[near]
        at = np.where(below, left[open_], right[open_]) - 1
        left[open_] -= below
        right[open_] += ~below
        bound = gap * gap / size + (point_spread[open_] - spread[at]) ** 2
        close = bound * (1 - 1e-9) - 1 <= best[open_]
        rows, numbers = open_[close], order[at[close]]
        apart = points[rows] - centroids[numbers]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[rows]) | ((distance == best[rows]) & (numbers < found[rows]))
        found[rows[better]], best[rows[better]] = numbers[better], distance[better]
    return found, best


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return scaled(batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's number and component sums of the vectors nearest to each centroid."""
    count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        points = _vectors(batch, centroids.shape[1])
        cluster, _ = nearest(points, centroids)
        count += np.bincount(cluster, minlength=len(centroids))
        np.add.at(sums, cluster, points)
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
        ["cluster", "n", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = nearest(_vectors(batch, centroids.shape[1]), centroids)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                         ["vec_id", "cluster", "distance"])


def first_centroids(vectors: DataFrame, count: int, seed: str) -> np.ndarray:
    """``count`` vectors that a hash of their ids picks evenly, in the order of the hashes.

    Rows without an id come last, rows with one id in the order of their components.
    """
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select("embedding", picked.alias("picked")).orderBy(F.col("picked").asc_nulls_last(), "embedding").limit(count)
    found = [r["embedding"] for r in rows.collect()]
    return scaled(np.array(found, np.float64)) if found else np.zeros((0, 1), np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floored mean of the vectors nearest to each; one without vectors stays."""
    totals = vectors.select("embedding").mapInArrow(partial(_sums, centroids=centroids), "cluster int, n long, sums array<long>")
    totals = totals.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(centroids.shape[1])]).alias("sums"))
    new = centroids.copy()
    for row in totals.collect():
        new[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return new


def clustered(embeddings: DataFrame, count: int = 40, rounds: int = 5, size: int = 64, seed: str = "2") -> DataFrame:
    """The cluster of every vector of ``size`` components after ``rounds`` moves of ``count`` centroids.

    Returns ``vec_id, cluster, distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of the centroid's comma-joined
    components). Vectors that are null, have another size or hold a null or
    non-finite component are in no cluster and have no row. Repeated rows are
    vectors of their own; with fewer vectors than ``count`` each is a centroid.
    Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    found = checkpointed(vectors.mapInArrow(partial(_assigned, centroids=centroids), "vec_id long, cluster int, distance long"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(k, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
             for k, n in inertia.items()]
    about = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
