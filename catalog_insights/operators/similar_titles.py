"""The most similar titles of every product, by a search in cells of title vectors.

Comparing every product with every other would cost the square of their number.
So each distinct title vector belongs to the nearest of about sqrt(n) cells (an inverted-file
index), and looks for neighbours in the ``PROBES`` cells nearest to it.  Within a cell,
blocks of vectors meet blocks of searching ones, so a crowded cell is many small rows
and never one large group.  Many titles have equal vectors ('unknown' above all); these
are searched once, and their products are each other's nearest neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.operators.joins import hot_key_salts, join_unique_side
from catalog_insights.operators.staging import map_batches, numbered, stored

NEIGHBOURS = 10
PROBES = 16
ROUNDS = 5
BLOCK = 2048
# Cells are chosen on about this many vectors at most.
SAMPLE = 100_000
MAX_CELLS = 16_384
_SEED = 5


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def cell_centres(vectors: DataFrame, n: int) -> np.ndarray:
    """About sqrt(n) directions around which the vectors gather, by k-means on a sample."""
    share = min(1.0, SAMPLE / n)
    sample = vectors.where(F.pmod(F.xxhash64("key", F.lit(_SEED)), F.lit(1_000_003)) < share * 1_000_003).orderBy("key").select("vector").toArrow()
    x = _unit(_rows(sample.column("vector").combine_chunks()))
    centres = x[: max(1, min(MAX_CELLS, int(n**0.5), len(x)))]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(x[i : i + BLOCK] @ centres.T).argmax(axis=1) for i in range(0, len(x), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        # A cell without vectors, or whose vectors cancel out, stays where it is.
        moved = np.linalg.norm(sums, axis=1) > 1e-9
        centres = np.where(moved[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)
    return centres


def _in_cells(centres: np.ndarray, probes: int):
    """``cell, id, vector`` for the ``probes`` cells nearest to each vector, which gets length 1 and single precision."""

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                own = _unit(_rows(part.column("vector")))
                near = own @ centres.T
                n = min(probes, len(centres))
                cells = np.argpartition(-near, n - 1, axis=1)[:, :n]
                yield pa.record_batch({
                    "cell": pa.array(cells.ravel().astype(np.int32)), "id": pa.array(np.repeat(part.column("id").to_numpy(), n)),
                    "vector": pa.array([v.tobytes() for v in own.astype(np.float32) for _ in range(n)], pa.binary()),
                })

    return run


def _packed(batches):
    """Vectors that follow each other in the same cell, up to ``BLOCK`` in a row."""
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else []
        for a, b in zip(starts, [*starts[1:], len(cells)], strict=True):
            for first in range(a, b, BLOCK):
                part = batch.slice(first, min(BLOCK, b - first))
                yield pa.record_batch({
                    "cell": pa.array([cells[a]], pa.int32()), "ids": pa.array([part.column("id").to_numpy()], pa.list_(pa.int64())),
                    "vectors": pa.array([b"".join(part.column("vector").to_pylist())]),
                })


def _compared(top: int):
    """For each searching vector, one row with its nearest ones in the other block."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, others = (batch.column(c)[row].values.to_numpy() for c in ("ids", "other_ids"))
                own, theirs = (np.frombuffer(batch.column(c)[row].as_py(), np.float32).astype(float).reshape(len(k), -1) for c, k in (("vectors", ids), ("other_vectors", others)))
                near = own @ theirs.T
                near[ids[:, None] == others[None, :]] = -np.inf
                n = min(top, len(others))
                best = np.argpartition(-near, n - 1, axis=1)[:, :n]
                found = near[np.arange(len(ids))[:, None], best]
                held = np.isfinite(found)
                ends = pa.array(np.concatenate([[0], held.sum(axis=1).cumsum()]).astype(np.int32))
                yield pa.record_batch({
                    "id": pa.array(ids), "near": pa.ListArray.from_arrays(ends, pa.array(others[best][held])),
                    "similarity": pa.ListArray.from_arrays(ends, pa.array(np.clip(found[held], -1.0, 1.0))),
                })

    return run


def nearest_vectors(vectors: DataFrame, top: int = NEIGHBOURS, probes: int = PROBES) -> DataFrame:
    """``key, near, similarity`` for about the ``top`` nearest others of each ``key, vector``, by cosine; no vector may be zero.

    Every vector goes to many cells and comes back with many neighbours, so numbers stand for the keys on the way.
    """
    vectors = numbered(vectors.select("key", "vector").orderBy("key"), "id")
    n = vectors.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], "key string, near string, similarity double")
    centres = cell_centres(vectors, n)
    placed = lambda cells: map_batches(vectors.select("id", "vector"), _in_cells(centres, cells), "cell int, id long, vector binary")
    blocks = "cell int, ids array<long>, vectors binary"
    pack = lambda rows: map_batches(rows.repartition("cell").sortWithinPartitions("cell"), _packed, blocks)
    living = pack(placed(1)).withColumnsRenamed({"ids": "other_ids", "vectors": "other_vectors"})
    pairs = pack(placed(probes)).join(living, "cell").drop("cell")
    found = map_batches(pairs, _compared(top), "id long, near array<long>, similarity array<double>")
    nearest_first = F.array_sort(F.flatten(F.collect_list(F.zip_with("similarity", "near", lambda s, i: F.struct((-s).alias("order"), i.alias("near"))))))
    best = found.repartition("id").groupBy("id").agg(F.slice(nearest_first, 1, top).alias("best")).select("id", F.explode("best").alias("b"))
    keys = vectors.select("id", "key")
    named = best.join(keys, "id").select("key", "b.*").join(keys.select(F.col("id").alias("near"), F.col("key").alias("near_key")), "near")
    return named.select("key", F.col("near_key").alias("near"), (-F.col("order")).alias("similarity"))


def similar_titles(embeddings: DataFrame, top: int = NEIGHBOURS, probes: int = PROBES) -> DataFrame:
    """``asin, titleVector, similar, similarity`` for every product of ``embeddings`` (``asin``, ``titleVector``).

    ``similar`` lists the ``top`` products with the nearest title vectors, nearest first, and ``similarity`` their
    cosines.  Products with a zero vector have empty lists and appear in none.
    """
    key = F.concat(*(F.hex(F.xxhash64("titleVector", F.lit(seed))) for seed in (1, 2)))
    rows = stored(embeddings.select("asin", "titleVector", F.when(F.exists("titleVector", lambda x: x != 0), key).alias("key")))
    known = rows.where("key is not null")
    # A list never needs more than these of the products that share a vector: its own product may be one of them.
    place = F.row_number().over(Window.partitionBy("key").orderBy("asin"))
    members = stored(
        known.withColumn("place", place).where(F.col("place") <= top + 1).groupBy("key")
        .agg(F.array_sort(F.collect_list("asin")).alias("asins"), F.any_value("titleVector").alias("vector"))
    )
    near = nearest_vectors(members.select("key", "vector"), top, probes)
    own = members.select("key", F.col("key").alias("near"), F.lit(1.0).alias("similarity"))
    listed = near.select("key", "near", "similarity").union(own).join(members.select(F.col("key").alias("near"), "asins"), "near")
    own_first = F.struct((F.col("near") != F.col("key")).alias("other"), (-F.col("similarity")).alias("order"), "near", "asins")
    merged = listed.groupBy("key").agg(F.array_sort(F.collect_list(own_first)).alias("groups"))
    items = F.flatten(F.transform("groups", lambda g: F.transform(g["asins"], lambda a: F.struct(a.alias("asin"), (-g["order"]).alias("similarity")))))
    lists = merged.select("key", F.slice(items, 1, top + 1).alias("items"))
    joined = join_unique_side(rows, lists, "key", "left", hot_key_salts(rows, "key"), spread=[F.col("asin")])
    others = F.slice(F.filter(F.coalesce("items", F.array().cast("array<struct<asin:string,similarity:double>>")), lambda i: i["asin"] != F.col("asin")), 1, top)
    return joined.select("asin", "titleVector", others.alias("others")).select("asin", "titleVector", F.col("others.asin").alias("similar"), F.col("others.similarity").alias("similarity"))
