"""K-means over integer vectors, exact, with most centroids ruled out unseen.

Vectors are turned once onto the principal axes of a sample and stored with their
first `LEADING` coordinates there and the length of what these leave out, the
residual. For a vector and a centroid, the squared distance of the leading
coordinates plus the squared difference of the residuals can't exceed their true
squared distance. Only centroids for which this bound doesn't exceed the distance
of the likeliest one are compared in full, in integers, so results don't depend on
rounding, on the sample or on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written

LEADING = 12
SAMPLE = 20_000
LARGEST = 1 << 28
ROWS = 4096


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: str = "2", vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector to the nearest of k centroids; returns (key, cluster, distance) and the final centroids.

    Components become floor(scale * x). Vectors that are null, have another number
    of components than `size`, or have a null or non-finite one are left out.
    Centroids start as the k vectors whose key hashes lowest, and each round moves
    them to the floor of their vectors' mean; those without vectors stay. Distances
    are squared; of equally near centroids the first counts. With fewer than k
    vectors there are as many centroids as vectors. Repeated keys are vectors of
    their own. A component beyond 2**28 after scaling is an error, as distances
    would no longer fit 64 bits.

    The rotation is fitted on up to `SAMPLE` vectors; it changes the work, never the result.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * scale))
    kept = vectors.where(F.coalesce((F.size(x) == size) & finite, F.lit(False))).select(F.col(f"`{key}`").alias("key"), whole.alias("whole"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.orderBy(order, "key", "whole").limit(k).collect()
    if not first:
        return kept.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    axes = _principal_axes(kept, len(first[0]["whole"]))
    stored = written(_rotated(kept, axes))
    centroids = np.array([r["whole"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, axes)
    return _assigned(stored, centroids, axes).withColumnRenamed("key", key), centroids.tolist()


def centroid_digest(centroid: list[int]) -> str:
    """A centroid's SHA-256, over its components as decimal integers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def _principal_axes(kept: DataFrame, size: int) -> np.ndarray:
    """The leading directions of a bounded sample, as orthonormal columns."""
    rows = kept.select("whole").limit(SAMPLE).toArrow().column("whole").combine_chunks()
    sample = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    spread = np.cov(sample, rowvar=False) if len(sample) > 1 else np.eye(size)
    return np.linalg.eigh(np.atleast_2d(spread))[1][:, ::-1][:, :LEADING].copy()


def _turn(whole: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates, and as the last column the length of the rest."""
    x = whole.astype(np.float64)
    lead = x @ axes
    rest = np.einsum("ij,ij->i", x, x) - np.einsum("ij,ij->i", lead, lead)
    return np.column_stack([lead, np.sqrt(np.maximum(rest, 0))])


def _rotated(kept: DataFrame, axes: np.ndarray) -> DataFrame:
    """key, whole and turned, the last two as packed 32-bit integers and 64-bit floats."""
    size = len(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            whole = batch.column("whole").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            if len(whole) and max(whole.max(), -whole.min()) > LARGEST:
                raise ValueError("a vector's component is too large for 64-bit distances")
            yield pa.record_batch([batch.column("key"), _packed(whole.astype(np.int32)), _packed(_turn(whole, axes))], ["key", "whole", "turned"])

    schema = kept.select("key", F.lit(b"").alias("whole"), F.lit(b"").alias("turned")).schema
    return kept.mapInArrow(run, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _packed(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    rows = column.cast(pa.large_binary())
    start, end = np.frombuffer(rows.buffers()[1], np.int64)[[rows.offset, rows.offset + len(rows)]]
    return np.frombuffer(rows.buffers()[2], np.uint8)[start:end].view(kind).reshape(len(rows), -1)


def _nearest(whole: np.ndarray, turned: np.ndarray, centroids: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of the nearest centroid and their squared distance."""
    squares = np.einsum("ij,ij->i", turned, turned)[:, None] + np.einsum("ij,ij->i", other, other)
    # Products of leading coordinates and of residuals together: both parts of the bound in one.
    bound = squares - 2 * (turned @ other.T)
    bound -= 1 + 1e-9 * squares  # more than rounding can add
    rows = np.arange(len(whole))
    found = bound.argmin(axis=1)
    least = _squared(whole, centroids[found])
    left = bound <= least[:, None]
    left[rows, found] = False
    row, centroid = np.nonzero(left)
    exact = _squared(whole[row], centroids[centroid])
    # The nearest of all survivors, the lower number first.
    row, centroid, exact = np.concatenate([rows, row]), np.concatenate([found, centroid]), np.concatenate([least, exact])
    order = np.lexsort([centroid, exact, row])
    first = order[np.concatenate([[True], np.diff(row[order]) > 0])]
    return centroid[first], exact[first]


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", apart, apart)


def _moved(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centroids after one round: each task sums its vectors by cluster, and only these sums are sent."""
    other, (k, size) = _turn(centroids, axes), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for batch in _parts(batches):
            whole = _unpacked(batch.column("whole"), np.int32)
            found, _ = _nearest(whole, _unpacked(batch.column("turned"), np.float64), centroids, other)
            order = np.argsort(found, kind="stable")
            clusters, start, count = np.unique(found[order], return_index=True, return_counts=True)
            sums[clusters, :size] += np.add.reduceat(whole[order].astype(np.int64), start)
            sums[clusters, size] += count
        used = np.flatnonzero(sums[:, size])
        place = np.tile(np.arange(size + 1), len(used))
        yield pa.record_batch([pa.array(np.repeat(used, size + 1), pa.int32()), pa.array(place, pa.int32()), pa.array(sums[used].ravel())], ["cluster", "place", "total"])

    parts = stored.mapInArrow(run, "cluster int, place int, total long")
    totals = [[0] * (size + 1) for _ in range(k)]
    for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r["cluster"]][r["place"]] = int(r["total"])
    return np.array([[t // n for t in row] if n else old for (*row, n), old in zip(totals, centroids.tolist())], np.int64)


def _assigned(stored: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    other = _turn(centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found, exact = _nearest(_unpacked(batch.column("whole"), np.int32), _unpacked(batch.column("turned"), np.float64), centroids, other)
            yield pa.record_batch([batch.column("key"), pa.array(found, pa.int32()), pa.array(exact)], ["key", "cluster", "distance"])

    schema = stored.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return stored.mapInArrow(run, schema)
