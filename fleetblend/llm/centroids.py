"""K-means clustering of embeddings, using integer arithmetic for exact, deterministic results.

A point is closer to centroid ``b`` than to ``a`` if and only if it lies on ``b``'s side of their bisector, i.e.
``point . 2(b - a) > |b|^2 - |a|^2``. Given these normals and thresholds, finding the nearest centroid takes
k - 1 such comparisons, and only the distance to that centroid is computed. Centroids are sent to every task,
so each iteration shuffles only k partial sums per partition, regardless of cluster skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat,
    expr,
    floor,
    forall,
    lit,
    sha2,
    transform,
)

from fleetblend.llm.batches import lengths_to_offsets, segment_sums
from fleetblend.models.arrow import column_to_matrix
from fleetblend.sources.scratch import materialize

# Each task caches pairwise normals up to this many components in total. The rest are recomputed per batch.
_KEPT_COMPONENTS = 1 << 24

_MAX_LONG = 2**63 - 1

Centroids = Sequence[Sequence[int]]


def quantize(vectors_df: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Return ``(vec_id, point)``, mapping each ``embedding`` value ``x`` to ``floor(scale * x)``, clamped to 64 bits.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_valid = (array_size(components) == dimensions) & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    point = transform(components, lambda x: floor(x * scale))
    return (
        vectors_df.filter(is_valid)
        .select(col("vec_id").cast("long"), point)
        .toDF("vec_id", "point")
    )


def cluster(
    points: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Fit centroids to the output of ``quantize`` and return the ``assign_clusters`` columns for every point.

    Duplicate rows and rows with a null or duplicate ``vec_id`` count as ordinary points. With fewer than ``k``
    points, there are as many clusters as points. Empty input yields empty output. Other columns are ignored.
    """
    points = materialize(points.select("vec_id", "point"))
    return assign_clusters(points, fit_centroids(points, k, rounds, seed))


def fit_centroids(points: DataFrame, k: int, rounds: int, seed: int) -> Centroids:
    """Run ``rounds`` k-means iterations from the ``k`` points with the smallest SHA-256 of ``<seed>:<vec_id>``.

    Null ids sort last, and ties are broken by ``point``. Each iteration sets every centroid to the mean of its
    points, rounded down. Empty clusters keep their previous centroid.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sample_key = sha2(concat(lit(f"{seed:d}:"), col("vec_id").cast("string")), 256)
    centroids = [
        row["point"]
        for row in points.orderBy(sample_key.asc_nulls_last(), "point").take(k)
    ]
    for _ in range(rounds if centroids else 0):
        partial_sums_df = points.select("point").mapInArrow(
            CentroidBisectors(centroids).sums, "slot long, total decimal(38, 0)"
        )
        totals = np.zeros((len(centroids), 1 + len(centroids[0])), object)
        for flat_index, total in (
            partial_sums_df.groupBy("slot").agg(F.sum("total")).collect()
        ):
            totals.flat[flat_index] = int(total)
        centroids = [
            [total // n for total in sums] if n else old
            for (n, *sums), old in zip(totals, centroids)
        ]
    return centroids


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each point's ``vec_id``, nearest ``cluster``, its ``centroid`` and the squared ``distance`` to it.

    Ties go to the lowest cluster id. ``cluster_inertia`` and ``inertia`` sum the distances over the cluster
    and over all points, respectively. Distances and sums that overflow 64 bits are null.
    """
    assigned_df = materialize(
        points.mapInArrow(
            CentroidBisectors(centroids).winners,
            "vec_id long, cluster int, distance long",
        )
    )
    exact_sum = expr(
        f"sum(coalesce(CAST(distance AS decimal(20, 0)), {_MAX_LONG + 1}))"
    )
    inertias = {
        cluster_id: int(total)
        for cluster_id, total in assigned_df.groupBy("cluster").agg(exact_sum).collect()
    }
    cluster_stats = {
        "cluster": pa.array(inertias, pa.int32()),
        "centroid": pa.array(
            [centroids[cluster_id] for cluster_id in inertias], pa.list_(pa.int64())
        ),
        "cluster_inertia": _as_longs(np.array(list(inertias.values()), object)),
        "inertia": _as_longs(np.full(len(inertias), sum(inertias.values()), object)),
    }
    return assigned_df.join(
        broadcast(points.sparkSession.createDataFrame(pa.table(cluster_stats))),
        "cluster",
    )


class CentroidBisectors:
    """Executor-side nearest-centroid search and partial aggregation using pairwise bisectors."""

    def __init__(self, centroids: Centroids):
        self.centroids = np.array(centroids, np.int64)
        self._kept = {}

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lowest index."""
        best = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            normals, thresholds = self._bisectors(candidate, points.dtype)
            best[np.einsum("ij,ij->i", points, normals[best]) > thresholds[best]] = (
                candidate
            )
        return best

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``(vec_id, cluster, distance)`` for every point."""
        for batch in filter(len, batches):
            points = self._exact(batch)
            cluster_ids = self.nearest(points)
            distance = ((points - self.centroids[cluster_ids]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": cluster_ids,
                    "distance": _as_longs(distance),
                }
            )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's point count and vector sum per cluster, as non-zero cells of a flattened matrix."""
        totals = np.zeros((len(self.centroids), 1 + self.centroids.shape[1]), object)
        for points in map(self._exact, filter(len, batches)):
            cluster_ids = self.nearest(points)
            sizes = np.bincount(cluster_ids, minlength=len(totals))
            totals += np.column_stack(
                [
                    sizes,
                    segment_sums(
                        points[cluster_ids.argsort()], lengths_to_offsets(sizes)
                    ),
                ]
            )
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "slot": indices,
                "total": pa.array(totals.take(indices).tolist(), pa.decimal128(38, 0)),
            }
        )

    def _bisectors(
        self, candidate: int, kind: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bisector normals and thresholds between ``candidate`` and each lower-indexed centroid."""
        if (candidate, kind) in self._kept:
            return self._kept[candidate, kind]
        centroids = self.centroids[: candidate + 1].astype(kind)
        squared_norms = (centroids**2).sum(axis=1)
        bisectors = (
            2 * (centroids[-1] - centroids[:-1]),
            squared_norms[-1] - squared_norms[:-1],
        )
        if candidate * centroids.size // 2 <= _KEPT_COMPONENTS:
            self._kept[candidate, kind] = bisectors
        return bisectors

    def _exact(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the points as fixed-width integers, or as Python ints if a product or sum could overflow."""
        points = column_to_matrix(batch, "point")
        max_abs = max(
            abs(int(bound))
            for values in (points, self.centroids)
            for bound in (values.min(), values.max())
        )
        fits_int64 = (
            max(4 * max_abs**2 * points.shape[1], max_abs * len(points)) <= _MAX_LONG
        )
        return points if fits_int64 else points.astype(object)


def _as_longs(values: np.ndarray) -> pa.Array:
    overflow_mask = values > _MAX_LONG
    return pa.array(
        np.where(overflow_mask, 0, values).astype(np.int64), mask=overflow_mask
    )
