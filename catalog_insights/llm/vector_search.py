"""Exact top-k search by inner product: a nearest-neighbour join over Voronoi cells.

After Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce".
With one more coordinate, the largest inner product is the smallest distance, so the
triangle inequality holds.  Data and queries go to their nearest pivots.  Each group's
summary (its radius and the smallest distances to its pivot) bounds how far the k-th
neighbour of any query can be, and vectors beyond this bound are not sent to the
queries' group.  Groups are divided into blocks of bounded size, which are solved
locally and merged.

Of identical vectors only the first ``k + 1`` take part, since no query can return more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.llm.workspace import cut_lineage, map_batches

PIVOTS = 128
BLOCK_QUERIES = 1024
BLOCK_VECTORS = 16_384


def integers(vector: Column) -> Column:
    """floor(256 x) of each component; NULL for vectors that are NULL or hold NULL or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(x: np.ndarray, x_last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From each vector, with its additional coordinate, to each pivot."""
    full = np.hstack([x, x_last[:, None]])
    square = (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _summaries(pivots: np.ndarray, longest: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), pivots.shape[1] - 1)
            away = _distances(x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0)), pivots)
            cell = away.argmin(1)
            near = away[np.arange(len(x)), cell]
            order = np.lexsort((near, cell))
            place = np.arange(len(x)) - np.searchsorted(cell[order], cell[order])
            kept = order[place <= k]
            yield pa.record_batch({"cell": cell[kept], "near": near[kept]})

    return run


def _query_bounds(pivots: np.ndarray, groups: int, near: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = near[:, 0].astype(int)
        for batch in batches:
            q = _matrix(batch.column("v"), pivots.shape[1] - 1)
            away = _distances(q, np.zeros(len(q)), pivots)
            reach = away[:, cells] + near[:, 1]
            bound = np.partition(reach, k, axis=1)[:, k] if reach.shape[1] > k else np.full(len(q), np.inf)
            group = away[:, :groups].argmin(1)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("row", "vec_id", "v")}, "group": group,
                "radius": away[np.arange(len(q)), group], "bound": bound,
            })

    return run


def _needed(pivots: np.ndarray, longest: float, reach: np.ndarray):
    """Sends each vector to the groups whose queries it may be a neighbour of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), pivots.shape[1] - 1)
            away = _distances(x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0)), pivots[: len(reach)])
            at, group = np.nonzero(away <= reach * (1 + 1e-9) + 1e-6)
            yield pa.record_batch({"group": group, **{c: batch.column(c).take(pa.array(at)) for c in ("row", "vec_id", "v")}})

    return run


def _solve(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ("query", "query_id", "row", "vec_id", "score")
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5]
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            flat = lambda t: np.stack(t.column("v").to_numpy())
            x, row, vec_id = flat(vectors), vectors.column("row").to_numpy(), vectors.column("vec_id").to_numpy()
            q, own, query_id = flat(queries), queries.column("row").to_numpy(), queries.column("vec_id").to_numpy()
            for i in range(len(q)):
                score = x @ q[i]
                score[row == own[i]] = -np.inf
                least = np.partition(score, max(len(score) - k, 0))[max(len(score) - k, 0)]
                at = np.flatnonzero((score >= least) & (score > -np.inf))
                at = at[np.argsort(-score[at], kind="stable")[:k]]
                n = len(at)
                found.append([np.full(n, own[i]), np.full(n, query_id[i]), row[at], vec_id[at], score[at].astype(np.int64)])
        return pa.table({name: np.concatenate(c) for name, c in zip(names, zip(*found, strict=True), strict=True)})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query row the ``k`` highest inner products with other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components become integers first (see ``integers``).
    Ties go to the smaller ``vec_id``.  NULL ids, vectors that ``integers`` rejects, and vectors of another
    length than most have take no part.  Repeated rows are rows of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), integers(F.col("embedding")).alias("v"), is_query.alias("is_query"))
    rows = cut_lineage(rows.where("vec_id is not null and size(v) > 0").withColumn("row", F.monotonically_increasing_id()))
    spark, result = rows.sparkSession, "query_id long, rank int, vec_id long, score long"
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == usual["n"])
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id", "row"))
    data = cut_lineage(rows.withColumn("copy", first).where(F.col("copy") <= k + 1).select("row", "vec_id", "v"))
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = data.agg(F.max(norm)).first()[0]
    queries = rows.where("is_query").select("row", "vec_id", "v")
    groups = min(PIVOTS, 1 + queries.count() // BLOCK_QUERIES)

    chosen = np.array([r["v"] for r in data.orderBy(F.xxhash64("v"), "row").limit(PIVOTS).collect()])
    pivots = np.hstack([chosen, np.sqrt(np.maximum(longest - (chosen**2).sum(1), 0))[:, None]])
    groups = min(groups, len(pivots))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("near"))
    near = map_batches(data, _summaries(pivots, longest, k), "cell long, near double").withColumn("place", place)
    near = np.array(near.where(F.col("place") <= k + 1).select("cell", "near").collect())  # at most k + 1 for each pivot

    bounded = cut_lineage(map_batches(
        queries, _query_bounds(pivots, groups, near, k), "row long, vec_id long, v array<double>, group long, radius double, bound double"
    ))
    reach, held = np.full(groups, -1.0), np.zeros(groups, int)
    for r in bounded.groupBy("group").agg(F.max("radius"), F.max("bound"), F.count("*")).collect():
        reach[r[0]], held[r[0]] = r[1] + r[2], r[3]
    needed = map_batches(data, _needed(pivots, longest, reach), "group long, row long, vec_id long, v array<double>")

    blocks = F.array(*(F.lit(int(-(-n // BLOCK_QUERIES))) for n in held))[F.col("group").cast("int")]
    chunks = -(-data.count() // BLOCK_VECTORS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    left = bounded.withColumn("block", F.pmod(F.xxhash64("row"), blocks)).withColumn("chunk", every(F.lit(chunks)))
    right = needed.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks))).withColumn("block", every(blocks))
    keys, columns = ("group", "block", "chunk"), ("row", "vec_id", "v")
    local = left.select(*keys, *columns).groupBy(*keys).cogroup(right.select(*keys, *columns).groupBy(*keys)).applyInArrow(
        _solve(k), "query long, query_id long, row long, vec_id long, score long"
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return local.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
