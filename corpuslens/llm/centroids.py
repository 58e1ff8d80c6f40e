"""Clustering vectors around centroids in exact integer arithmetic, on dictionary-encoded vectors.

Vectors are turned into integers and stored once in chunks. Within a chunk, each block of dimensions has a
dictionary of the different subvectors that occur there, and a vector is a row of codes. A round
computes the distance of every dictionary entry to every centroid once; a vector's distances are
sums of those by its codes, and the sums for the new centroids come from counting codes. Only these sums
reach the driver, a number for each centroid and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.frames import stored

SCALE = 1024  # integers are floor(SCALE * component)
CHUNK = 1 << 16  # vectors that share dictionaries; their codes fit 16 bits
LIMIT = float(1 << 17)  # components up to here have distances that fit 64 bits, for up to 100 dimensions
_GAIN = 4  # blocks widen while the chunk has so many vectors for each different subvector


@dataclass
class Clustering:
    """Result of ``cluster_vectors``."""

    assigned: DataFrame  # the id column, cluster int, distance bigint (squared, between integers)
    centroids: list[list[int]]
    inertia: list[int]  # distances summed over each cluster


class Chunk:
    """Encoded vectors: for each block of ``width`` dimensions, codes into its part of ``entries``."""

    def __init__(self, width: int, sizes: np.ndarray, entries: np.ndarray, codes: np.ndarray):
        self.width, self.sizes, self.entries, self.codes = width, sizes, entries, codes
        self.block = np.repeat(np.arange(len(sizes)), sizes)  # of each entry
        self.first = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, vectors: np.ndarray) -> Chunk:
        width, found = 1, cls._encode(vectors, 1)
        while vectors.shape[1] % (2 * width) == 0:
            wider = cls._encode(vectors, 2 * width)
            if max(map(len, (e for e, _ in wider))) * _GAIN > len(vectors):
                break
            width, found = 2 * width, wider
        return cls(width, np.array([len(e) for e, _ in found]), np.concatenate([e for e, _ in found]),
                   np.stack([c for _, c in found]).astype(np.uint16))

    @staticmethod
    def _encode(vectors: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Different subvectors and codes of each block."""
        blocks = []
        for k in range(0, vectors.shape[1], width):
            part = np.ascontiguousarray(vectors[:, k:k + width])
            # Rows compared as bytes: any order will do.
            _, first, codes = np.unique(part.view(f"V{8 * width}").ravel() if width > 1 else part.ravel(),
                                        return_index=True, return_inverse=True)
            blocks.append((part[first], codes.ravel()))
        return blocks

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equals, and its squared distance."""
        parts = centroids.reshape(len(centroids), -1, self.width).transpose(1, 0, 2)[self.block]
        partial = ((self.entries[:, None, :] - parts) ** 2).sum(axis=2)
        distance = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64)
        for first, codes in zip(self.first, self.codes):
            distance += partial[first + codes]
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each cluster."""
        total = np.zeros((k, len(self.sizes), self.width), dtype=np.int64)
        for block, (first, size, codes) in enumerate(zip(self.first, self.sizes, self.codes)):
            counts = np.bincount(cluster * size + codes, minlength=k * size).reshape(k, size)
            total[:, block] = counts @ self.entries[first:first + size]
        return total.reshape(k, -1)


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, all finite and within ``LIMIT``."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LIMIT))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def _integers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, dimensions)


def _encode(dimensions: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def chunk(rows: pa.Table) -> pa.RecordBatch:
            ids = rows["id"].combine_chunks()
            found = Chunk.of(_integers(rows["vector"].combine_chunks(), dimensions))
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([found.width], pa.int32()),
                pa.array([found.sizes], pa.list_(pa.int32())), pa.array([found.entries.tobytes()]),
                pa.array([found.codes.tobytes()])], ["ids", "width", "sizes", "entries", "codes"])

        for batch in batches:
            while len(batch):
                part = batch.slice(0, CHUNK - sum(map(len, waiting)))
                waiting.append(part)
                batch = batch.slice(len(part))
                if sum(map(len, waiting)) == CHUNK:
                    yield chunk(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield chunk(pa.Table.from_batches(waiting))

    return encode


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Chunk]]:
    for batch in batches:
        for k in range(len(batch)):
            width, sizes = batch.column("width")[k].as_py(), np.array(batch.column("sizes")[k].as_py())
            entries = np.frombuffer(batch.column("entries")[k].as_buffer(), np.int64).reshape(-1, width)
            codes = np.frombuffer(batch.column("codes")[k].as_buffer(), np.uint16).reshape(len(sizes), -1)
            yield batch.column("ids")[k].values, Chunk(width, sizes, entries, codes)


def _totals(chunks: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each centroid: sums of its vectors' components, their distances, their number."""
    k, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in _chunks(batches):
            cluster, distance = chunk.nearest(centroids)
            own = np.zeros((k, dimensions + 3), dtype=np.int64)
            own[:, :dimensions] = chunk.sums(cluster, k)
            np.add.at(own[:, -3], cluster, distance >> 32)  # in halves, so that no sum leaves 64 bits
            np.add.at(own[:, -2], cluster, distance & 0xFFFFFFFF)
            own[:, -1] = np.bincount(cluster, minlength=k)
            at = np.indices(own.shape, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (*at, own)], ["cluster", "item", "total"])

    result = [[0] * (dimensions + 3) for _ in range(k)]
    found = chunks.mapInArrow(totals, "cluster int, item int, total bigint")
    for row in found.groupBy("cluster", "item").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        result[row.cluster][row.item] = int(row.total)
    return [[*r[:dimensions], (r[-3] << 32) + r[-2], r[-1]] for r in result]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                    vec_id: str = "vec_id", vector: str = "embedding") -> Clustering:
    """Groups vectors around ``k`` centroids by Lloyd's algorithm, with the same result on any cluster.

    Components become integers, floor(1024 * x). The first centroids are the vectors whose ids hash least
    with ``seed``. Each round assigns every vector to its nearest centroid (the first of equals) and moves
    each centroid to the mean of its vectors, rounded down; one without vectors stays. Vectors that are
    null, of another length or with a component that is null, not finite or beyond ``LIMIT`` are left out.
    Repeated rows count as often as they come; with fewer than ``k`` vectors there are fewer centroids.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).where(usable(F.col("vector"), dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.orderBy(order, "vector").limit(k).collect()
    centroids = np.floor(SCALE * np.array([r.vector for r in chosen], np.float64)).astype(np.int64).reshape(-1, dimensions)
    kind = rows.schema["id"].dataType.simpleString()
    if not chosen:
        return Clustering(rows.select(F.col("id").alias(vec_id), F.lit(0).alias("cluster"),
                                      F.lit(0).cast("bigint").alias("distance")), [], [])
    chunks = stored(rows.mapInArrow(
        _encode(dimensions), f"ids array<{kind}>, width int, sizes array<int>, entries binary, codes binary"), "encoded-vectors")
    for _ in range(rounds):
        for own, total in zip(centroids, _totals(chunks, centroids)):
            if total[-1]:
                own[:] = [t // total[-1] for t in total[:dimensions]]
    inertia = [total[-2] for total in _totals(chunks, centroids)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in _chunks(batches):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             [vec_id, "cluster", "distance"])

    return Clustering(chunks.mapInArrow(assign, f"`{vec_id}` {kind}, cluster int, distance bigint"),
                      centroids.tolist(), inertia)
