"""Centroid clustering with zone maps: whole blocks of vectors rule out most centroids at once.

Vectors are ordered along a Hilbert curve through their leading components, so that
neighbours in that order are close to each other, and cut into blocks.  Every block
keeps the smallest and largest value of each component.  In a round, a centroid is
compared with a block's vectors only if some point of that box can be as near to it
as to the centroid next to the box's middle; the others cannot win.  The comparison
that remains is exact, in integers, and a round sends one row per centroid and task
through the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.workspace import cut_lineage, map_batches

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
BLOCK_ROWS = 256
CURVE_COMPONENTS = 8
CURVE_BITS = 7
#: Scaled components are below this, so that squared distances fit a long.
LIMIT = 1 << 27
#: Up to here, sums of 64 products of two differences are exact in doubles.
_EXACT_IN_DOUBLES = 1 << 21
_BLOCKS = "ids array<long>, vectors binary, low binary, high binary"


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (components of ``bits`` bits each; at most 63 in all).

    Follows Skilling's transform ("Programming the Hilbert curve"), for all rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        q, rest = 1 << bit, (1 << bit) - 1
        for axis in x:
            turned = axis & q != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & rest)
            x[0] ^= np.where(turned, rest, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def scaled(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, v``: the vectors of exactly ``COMPONENTS`` finite components, each as the integer floor(``SCALE`` * x).

    Vectors that are NULL, of another length, or hold NULL, NaN, an infinity or a value
    beyond ``LIMIT`` / ``SCALE`` take no part.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT // SCALE)
    whole = (F.size(vector) == COMPONENTS) & F.forall(vector, lambda x: F.coalesce(fits(x), F.lit(False)))
    kept = vectors.where(F.coalesce(whole, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)


def _places(low: np.ndarray, high: np.ndarray):
    step = np.maximum(high - low, 1) / (1 << CURVE_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("v"))[:, :CURVE_COMPONENTS] - low) / step
            place = hilbert_order(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.record_batch({**dict(zip(batch.schema.names, batch.columns, strict=True)), "place": pa.array(place)})

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            v = _matrix(part.column("v")).astype(np.int32)
            yield pa.record_batch({
                "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                **{k: pa.array([x.tobytes()]) for k, x in (("vectors", v), ("low", v.min(axis=0)), ("high", v.max(axis=0)))},
            })


def in_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors of ``scaled`` in Hilbert order, ``BLOCK_ROWS`` to a row, with the box around each block."""
    lead = [F.col("v")[i] for i in range(CURVE_COMPONENTS)]
    ends = vectors.agg(*(f(c) for f in (F.min, F.max) for c in lead)).first()
    low, high = np.array([x or 0 for x in ends], float).reshape(2, -1)
    placed = map_batches(vectors, _places(low, high), "vec_id long, v array<long>, place long")
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    return cut_lineage(map_batches(ordered, _blocks, _BLOCKS))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers, ascending, of the centroids that can be nearest to a point of the box.

    For the centroid b nearest to the box's middle and another one a, the difference of a point's
    squared distances to a and b is linear in the point, so its least value over the box is known exactly.
    """
    if max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) > _EXACT_IN_DOUBLES:
        return np.arange(len(centroids))
    c = centroids.astype(float)
    b = np.argmin(((c - (low + high) / 2) ** 2).sum(axis=1))
    slope = 2 * (c[b] - c)
    least = np.where(slope > 0, low * slope, high * slope).sum(axis=1) + (c**2).sum(axis=1) - (c[b] ** 2).sum()
    return np.flatnonzero(least <= 0)


def nearest(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, its nearest centroid's position (ties: the first) and the exact squared distance."""
    if max(np.abs(v).max(), np.abs(centroids).max()) <= _EXACT_IN_DOUBLES:
        x, c = v.astype(float), centroids.astype(float)
        distance = (x**2).sum(axis=1)[:, None] - 2 * x @ c.T + (c**2).sum(axis=1)
    else:
        distance = np.stack([((v.astype(np.int64) - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(v)), best].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for ids, *buffers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            v, low, high = (np.frombuffer(b, np.int32).reshape(-1, COMPONENTS) for b in buffers)
            able = candidates(low[0], high[0], centroids)
            best, distance = nearest(v, centroids[able])
            yield ids, v, able[best], distance


def _sums(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, v, cluster, _ in _assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            for k in np.unique(cluster):
                total[k] += v[cluster == k].sum(axis=0, dtype=np.int64)
        held = np.flatnonzero(count)
        yield pa.record_batch({"cluster": pa.array(held, pa.int32()), "n": pa.array(count[held]), "total": pa.array(list(total[held]), pa.list_(pa.int64()))})

    return run


def _rows(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch({"vec_id": pa.array(ids, pa.int64()), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return run


def first_centroids(vectors: DataFrame, order: Column, clusters: int = CLUSTERS) -> np.ndarray:
    """The ``clusters`` vectors that come first by ``order``; equal ones by their components."""
    rows = vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    return np.array([r["v"] for r in rows], np.int64).reshape(-1, COMPONENTS)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    sums = map_batches(blocks, _sums(centroids), "cluster int, n long, total array<long>")
    out = centroids.copy()
    for r in sums.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(COMPONENTS))).collect():
        out[r[0]] = [total // r[1] for total in r[2:]]
    return out


def clustered(vectors: DataFrame, order: Column, vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds, and what is known of that cluster.

    ``vectors`` has ``vec_id`` and ``vector``; ``scaled`` says which rows take part.  Returns
    ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; NULL beyond a long) and
    ``centroid_sha256``.  Repeated rows count and return each time; with fewer vectors than
    ``clusters``, each starts a cluster, and equal ones leave all but the first empty.
    """
    kept = scaled(vectors, vector)
    centroids = first_centroids(kept, order, clusters)
    blocks = in_blocks(kept)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(blocks, centroids)
    found = cut_lineage(map_batches(blocks, _rows(centroids), "vec_id long, cluster int, distance long"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    per_cluster = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    known = per_cluster.join(found.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each centroid.
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.scalar().alias("inertia"), "centroid_sha256"
    )
