"""Clusters of vectors around centroids, in exact integer arithmetic.

Each round gives every vector to its nearest centroid and moves the centroids
to the mean of what they got.  Centroids are sorted by the mean of their
components.  A vector starts at its own mean and looks outwards from there: the
gap between two means bounds the distance from below, and ends the search on
that side; the gap between the deviations from the means rules out more.
Distances are computed for the rest only, in integers, so that results don't
depend on how the vectors are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components stay below this, so that a squared distance of 64 of them fits into a long.
LARGEST = 1 << 27
#: Vectors that a task compares at a time.
BLOCK = 4096


def grid_points(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those vectors as integers, floor(scale * x) a component."""
    lists = column.cast(pa.list_(pa.float64()))
    kept = lists.is_valid().to_numpy(zero_copy_only=False) & (lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
    values = lists.filter(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # a null becomes NaN
    with np.errstate(invalid="ignore", over="ignore"):
        points = np.floor(values * scale)
        sound = (np.abs(points) < LARGEST).all(axis=1)  # False for NaN, too
    kept[kept] = sound
    return kept, points[sound].astype(np.int64)


class CentroidIndex:
    """Finds the nearest of some integer centroids by squared distance; of equally near ones that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        total = centroids.sum(axis=1)
        self.order = np.argsort(total, kind="stable")
        self.centroids, self.total = centroids[self.order], total[self.order]
        self.deviation = _deviation(self.centroids)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid."""
        size = points.shape[1]
        total, deviation = points.sum(axis=1), _deviation(points)
        start = np.searchsorted(self.total, total)
        found, least = np.full(len(points), len(self.order)), np.full(len(points), np.iinfo(np.int64).max)
        for side, first in ((-1, start - 1), (1, start)):
            open_, at = np.arange(len(points)), first.copy()
            while True:
                inside = (at >= 0) & (at < len(self.order))
                open_, at = open_[inside], at[inside]
                # Integers up to size * LARGEST squared are beyond a long; as floats they may be off by a little, hence the margin.
                means = (total[open_] - self.total[at]).astype(float) ** 2 / size * (1 - 1e-9)
                near = means <= least[open_]
                open_, at, means = open_[near], at[near], means[near]
                if not len(open_):
                    break
                gap = np.maximum(np.abs(deviation[open_] - self.deviation[at]) - 1e-9 * (deviation[open_] + self.deviation[at]), 0)
                tried = means + gap**2 * (1 - 1e-9) <= least[open_]
                own, with_ = open_[tried], at[tried]
                difference = points[own] - self.centroids[with_]
                distance, number = np.einsum("ij,ij->i", difference, difference), self.order[with_]
                better = (distance < least[own]) | ((distance == least[own]) & (number < found[own]))
                found[own[better]], least[own[better]] = number[better], distance[better]
                at = at + side
        return found, least


def _deviation(points: np.ndarray) -> np.ndarray:
    """Length of each point's difference from its mean."""
    return np.linalg.norm(points - points.mean(axis=1, keepdims=True), axis=1)


def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def first_centroids(vectors: DataFrame, k: int, seed: str, dimensions: int, scale: int) -> np.ndarray:
    """The ``k`` usable vectors that come first by a hash of ``seed`` and their id."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, points = grid_points(batch["embedding"], dimensions, scale)
            yield pa.record_batch([batch["vec_id"].filter(pa.array(kept)), pa.array(points.tolist(), pa.list_(pa.int64()))], ["vec_id", "point"])

    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = _usable(vectors).mapInArrow(usable, "vec_id long, point array<long>").orderBy(place, "point").limit(k).collect()
    return np.array([r.point for r in chosen], np.int64).reshape(-1, dimensions)


def _totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[np.ndarray, int, int]]:
    """Per cluster with vectors the sum of their components, how many there are, and the sum of their distances.

    Each task adds up its own vectors, so only a few numbers a cluster are shuffled.
    """
    k, dimensions = centroids.shape
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidIndex(centroids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), np.int64)
        for points in (points[i : i + BLOCK] for b in batches for points in [grid_points(b["embedding"], dimensions, scale)[1]] for i in range(0, len(points), BLOCK)):
            found, distance = shared.value.nearest(points)
            order = np.argsort(found, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(found[order]) != 0])
            rows = np.column_stack([points, np.ones_like(distance), distance])[order]
            sums[found[order][first]] += np.add.reduceat(rows, first)
        some = np.flatnonzero(sums[:, -2])
        places = np.tile(np.arange(dimensions + 2), len(some))
        yield pa.record_batch([pa.array(np.repeat(some, dimensions + 2)), pa.array(places), pa.array(sums[some].ravel())], ["cluster", "place", "total"])

    parts = _usable(vectors).mapInArrow(add, "cluster long, place long, total long")
    out: dict[int, np.ndarray] = {}
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        out.setdefault(cluster, np.zeros(dimensions + 2, np.int64))[place] = total
    return {c: (row[:-2], int(row[-2]), int(row[-1])) for c, row in out.items()}


def clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2", dimensions: int = 64, scale: int = 256) -> tuple[DataFrame, np.ndarray, dict[int, int]]:
    """The cluster of every usable vector, the final centroids, and the sum of squared distances per cluster.

    ``vectors`` has vec_id and embedding; the first result has vec_id, cluster
    and distance (squared, on the grid of 1 / ``scale``).  Vectors that are
    null, of another length, hold a null or non-finite component or one whose
    distances don't fit into a long (2^27 on the grid) are left out.  There are
    fewer clusters if there are fewer usable vectors.  Repeated rows each get a
    row.  A centroid that gets no vector stays where it is.
    """
    centroids = first_centroids(vectors, k, seed, dimensions, scale)
    for _ in range(rounds):
        for cluster, (total, n, _) in _totals(vectors, centroids, scale).items():
            centroids[cluster] = total // n
    inertia = {c: distance for c, (_, _, distance) in _totals(vectors, centroids, scale).items()}
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidIndex(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            kept, points = grid_points(batch["embedding"], dimensions, scale)
            found, distance = shared.value.nearest(points)
            yield pa.record_batch([batch["vec_id"].filter(pa.array(kept)), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return _usable(vectors).mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids, inertia
