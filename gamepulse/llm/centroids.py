"""Clusters of vectors around centroids, in exact integer arithmetic.

Distances to a few pivots place every vector at the apex of a simplex over them
(R. Connor et al., "High-dimensional simplexes for supermetric search", 2017).
Between two apexes the true distance has a lower and an upper bound that cost a
few coordinates only.  A centroid whose lower bound exceeds another one's upper
bound cannot be the nearest; the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamepulse.session import checkpointed

#: Integer components stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26

#: Vectors compared with all centroids in one go.
SLICE = 2_000

#: Share of a squared distance by which rounding may shift a bound, with ample room.
ROUNDING = 1e-4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to each row of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b.astype(np.int64)], axis=1)


class Simplex:
    """Pivots and the simplex that they span; pivots that add no dimension are left out."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots[:1]
        self._base = np.zeros((0, 0))
        self._inverse = self._base
        for pivot in pivots[1:]:
            apex = self.apexes(pivot[None, :])[0]
            if apex[-1] ** 2 > 1e-3 * (apex**2).sum():
                size = len(self._base)
                self._base = np.pad(self._base, ((0, 1), (0, 1)))
                self._base[size] = apex
                self._inverse = np.linalg.inv(self._base)
                self.pivots = np.concatenate([self.pivots, pivot[None, :]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector over the pivots, its height above them last."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        along = (squares[:, :1] + (self._base**2).sum(axis=1) - squares[:, 1:]) / 2 @ self._inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def possible_centroids(apexes: np.ndarray, centroid_apexes: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest of each vector by the bounds of their distances."""
    along, height = apexes[:, :-1], apexes[:, -1:]
    centre_along, centre_height = centroid_apexes[:, :-1], centroid_apexes[:, -1]
    base = (along**2).sum(axis=1)[:, None] + (centre_along**2).sum(axis=1) - 2 * along @ centre_along.T
    lower, upper = base + (height - centre_height) ** 2, base + (height + centre_height) ** 2
    slack = ROUNDING * ((apexes**2).sum(axis=1) + (centroid_apexes**2).sum(axis=1).max())
    return lower <= (upper.min(axis=1) + slack)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    exact = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    row, centre = np.nonzero(possible_centroids(apexes, centroid_apexes))
    exact[row, centre] = ((vectors[row] - centroids[centre]) ** 2).sum(axis=1)
    return exact.argmin(axis=1), exact.min(axis=1)


def integer_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``key`` and ``v``, the scaled components rounded down, of every complete vector."""
    sound = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False))  # false for NaN, which sorts last
    )
    return vectors.filter(sound).select(key, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Per vector ``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and the final ``centroid``.

    Components are multiplied by ``scale`` and rounded down.  The first
    centroids are the vectors whose keys have the smallest hashes under
    ``seed``; each round assigns every vector to the nearest centroid (the first
    of equally near ones) and moves centroids to the rounded-down mean of their
    vectors.  A centroid without vectors stays.  Left out are null vectors and
    those of another length, with a null or non-finite component or one so large
    that distances overflow.  Repeated rows count each; rows without a key are
    never first centroids.  Fewer vectors than ``clusters`` give fewer clusters,
    an empty table an empty result.
    """
    whole = integer_vectors(vectors, key, vector, dimensions, scale)
    rank: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    starts = whole.filter(F.col(key).isNotNull()).orderBy(rank, "v").limit(clusters).collect()
    assigned = StructType([vectors.schema[key], *StructType.fromDDL("cluster int, distance long").fields])
    if not starts:
        rest = "cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], StructType([*assigned.fields, *StructType.fromDDL(rest).fields]))
    centroids = np.array([r["v"] for r in starts], np.int64)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            apexes = simplex.apexes(_rows(batch.column(1), np.int64))
            cuts = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
            yield batch.append_column("apex", pa.ListArray.from_arrays(cuts, pa.array(apexes.ravel())))

    placed = StructType([*whole.schema.fields, *StructType.fromDDL("apex array<double>").fields])
    cached = checkpointed(whole.mapInArrow(project, placed))

    def compared(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple]:
        centre_apexes = simplex.apexes(centres)
        for batch in _slices(batches):
            rows = _rows(batch.column(1), np.int64)
            yield batch.column(0), rows, *nearest(rows, _rows(batch.column(2), float), centres, centre_apexes)

    def sums(centres: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centres), np.zeros(len(centres), np.int64)
            for _, rows, cluster, _ in compared(batches, centres):
                np.add.at(total, cluster, rows)
                count += np.bincount(cluster, minlength=len(centres))
            at = np.indices(centres.shape).reshape(2, -1)
            columns = [at[0], at[1], total.ravel(), np.repeat(count, centres.shape[1])]
            yield pa.record_batch([pa.array(c) for c in columns], names=["cluster", "component", "total", "n"])

        parts = cached.mapInArrow(add_up, "cluster long, component long, total long, n long")
        return parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n"))

    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, component, total, n in sums(centroids).collect():  # a row for each component of a centroid
            if n:
                moved[cluster, component] = total // n
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, cluster, distance in compared(batches, centroids):
            yield pa.record_batch([keys, pa.array(cluster, pa.int32()), pa.array(distance)], names=assigned.names)

    final = checkpointed(cached.mapInArrow(assign, assigned))
    inertia = dict(final.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(about), "cluster").select(*assigned.names, "cluster_inertia", "inertia", "centroid")
