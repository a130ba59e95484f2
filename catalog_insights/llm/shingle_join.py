"""Near-duplicate documents: an exact join on word shingles with adaptive prefixes.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  All documents list their shingles in one order,
rarest first.  If two sets overlap enough, their *prefixes* (the first fifth, and
a few more) must share shingles, so only prefixes are shuffled and compared.

How many more is chosen per document (adaptive multi-match prefixes; Wang, Li
and Feng, "Can we beat the prefix filtering?").  With ``need`` more shingles in
the prefix, a partner must share ``need`` of them, and more if the two sets differ
little in size (see ``needed``).  A document whose prefix holds
frequent shingles would meet many candidates by a single one, so it takes a
longer prefix when that is estimated to cost less than verifying them.

The estimates come from one pass that counts shingles in ``LEVELS`` cells by
hash and keeps those that stand out in a batch: a table of fixed size.  It only decides the
order and the prefix lengths; results do not depend on it.

Every set also has a sketch of ``SKETCH_BITS`` bits, each of which tells whether an odd number
of its shingles fall there.  Two sketches never differ in more bits than their sets in
shingles, so most pairs that share a passage only are left out without reading the sets.

Steps: equal sets become one class; prefixes of classes meet by shingle;
candidates are verified on their full sets; linked classes form groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.cells import may_hold, occupied
from catalog_insights.llm.components import merged_tokens, similarity_groups
from catalog_insights.llm.words import Words, as_long, slices, windows, words_of
from catalog_insights.llm.workspace import cut_lineage, map_batches

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_NEED = 6
LEVELS = 1 << 24
SKETCH_BITS = 256
_SHORT = np.uint64(0xA5A5A5A5A5A5A5A5)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Per text its distinct shingles, sorted; a text of fewer words has its whole sequence as the only one."""
    every = windows(words.hashes, SHINGLE_WORDS)
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(every[first : end - SHINGLE_WORDS + 1])
        elif end > first:
            yield windows(words.hashes[first:end], end - first) ^ _SHORT
        else:
            yield every[:0]


def row_key() -> Column:
    """A hash of a document's id and text, which names it where ids repeat."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - LEVELS.bit_length() + 1)).view(np.int64)


def _frequent_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(LEVELS, np.uint16)
        for part in slices(batch):
            found = [s for s in shingle_sets(words_of(part.column("text"))) if len(s)]
            if found:
                np.add.at(counts, _cells(np.concatenate(found)), 1)
        high = np.flatnonzero(counts >= 3 + 4 * counts.mean())
        yield pa.record_batch({"cell": high, "n": counts[high].astype(np.int64)})


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each cell of shingles 0, or about log2 of the number of documents that hold its frequent ones."""
    levels = np.zeros(LEVELS, np.uint8)
    counted = map_batches(docs.select("text"), _frequent_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counted = counted.where("n > 5").toArrow()  # at most LEVELS rows
    n = counted.column("n").to_numpy()
    levels[counted.column("cell").to_numpy()] = np.log2(n).astype(np.uint8) + 1
    return levels


def prefix(shingles: np.ndarray, levels: np.ndarray, min_percent: int) -> tuple[np.ndarray, int]:
    """The tokens of a set's prefix, and how many of them a partner must share."""
    n = len(shingles)
    level = levels[_cells(shingles)]
    tokens = np.sort((level.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))
    overlap = (min_percent * n + 99) // 100
    shortest = n - overlap + 1
    if tokens[shortest - 1] >> np.uint64(56) == 0:
        return tokens[:shortest], 1
    longest = min(MAX_NEED, overlap)
    held = tokens[: shortest + longest - 1] >> np.uint64(56)
    met = np.cumsum(np.where(held > 0, 2.0**held, 0))[shortest - 1 :]
    need = 1 + int(np.argmin(met + n * met / np.arange(1, longest + 1)))
    return tokens[: shortest + need - 1], need


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of a set's shingles in each of ``SKETCH_BITS`` places, packed into longs."""
    held = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).view(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(held.astype(np.uint8)).view(np.int64)


def _described(levels: np.ndarray, min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, keys, needs, prefixes, sketches = [], [], [], [], []
                for s in shingle_sets(words_of(part.column("text"))):
                    tokens, need = prefix(s, levels, min_percent) if len(s) else (s, 0)
                    sizes.append(len(s))
                    keys.append(set_key(s))
                    needs.append(need)
                    prefixes.append(tokens)
                    sketches.append(sketch(s))
                ends = np.cumsum([0, *map(len, prefixes)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(as_long(np.concatenate(prefixes))))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "row_key": part.column("row_key"),
                    "n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.int64()),
                    "need": pa.array(needs, pa.int32()), "prefix": tokens,
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                })

    return run


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit digest of a set; None for the empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _full_sets(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(pa.array(may_hold(wanted, batch.column("doc_key").to_numpy())))
            for part in slices(held):
                sets = list(shingle_sets(words_of(part.column("text"))))
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.record_batch({
                    "set_key": pa.array(map(set_key, sets), pa.int64()),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(as_long(np.concatenate(sets)))),
                })

    return run


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, row_key, n_shingles, component_id, group_key`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    ``component_id`` is the smallest ``doc_id`` of all documents that links of
    at least ``min_percent`` percent similarity connect with the row, itself included.
    NULL, empty and blank texts have no shingles and no links, so they keep their
    own id.  Repeated rows and rows that share a ``doc_id`` are documents of their
    own; ``row_key`` (see ``row_key()``) tells the latter apart.  A NULL id counts
    only where a group has no other.  Groups whose smallest ids are equal or NULL differ
    in ``group_key``, which is NULL for texts without shingles.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    levels = frequency_levels(docs)
    rows = cut_lineage(
        map_batches(
            docs.select("doc_id", "text", row_key().alias("row_key")),
            _described(levels, min_percent),
            "doc_id long, row_key long, n_shingles long, set_key long, need int, prefix array<long>, sketch array<long>",
        )
    )
    described = (
        rows.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("n_shingles", "need", "prefix")))
    )
    classes = cut_lineage(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("need").alias("need"), F.max("sketch").alias("sketch")))
    shared = merged_tokens(described.select(F.col("set_key").alias("node"), F.explode(F.array_distinct("prefix")).alias("token")))
    bits = [F.col("sketch")[i].alias(f"bits_{i}") for i in range(SKETCH_BITS // 64)]
    item = F.struct(F.col("set_key").alias("node"), "size", "need", *bits).alias("item")
    items = classes.select(F.col("set_key").alias("node"), item)
    # A text that others were made from has few shingles of its own, so others hold most of its prefix and it weighs most.
    postings = cut_lineage(shared.join(items, "node").select("token", "item", "times", "weight"))

    def needed(a: Column, b: Column) -> Column:
        """How many tokens the prefixes of two similar sets share; NULL where sizes or sketches rule a link out.

        Whatever else the sets have in common comes after one of the two prefixes.
        """
        sizes = a["size"] + b["size"]
        least = F.ceil(sizes * min_percent / (100 + min_percent))
        after = [F.ceil(x["size"] * min_percent / 100) - x["need"] for x in (a, b)]
        differ = sum(F.bit_count(a[f"bits_{i}"].bitwiseXOR(b[f"bits_{i}"])) for i in range(SKETCH_BITS // 64))
        possible = (least <= F.least(a["size"], b["size"])) & (differ <= sizes - 2 * least)
        return F.when(possible, F.greatest(least - F.greatest(*after), F.lit(1)))

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar; only documents in pairs are read for it."""
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = occupied(nodes.join(classes, "set_key").select(F.xxhash64("doc_id").alias("doc_key")), "doc_key")
        # Both joins below read the one shuffle of this aggregate.
        sets = (
            map_batches(
                docs.select("text", F.xxhash64("doc_id").alias("doc_key")),
                _full_sets(wanted),
                "set_key long, shingles array<long>",
            )
            .join(nodes, "set_key", "left_semi")
            .groupBy("set_key")
            .agg(F.any_value("shingles").alias("shingles"))
        )
        left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return (
            pairs.join(left, "a")
            .join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .where(f"100 * shared >= {min_percent} * (sizes - shared)")
            .select("a", "b")
        )

    groups = similarity_groups(postings, needed, verify)
    named = classes.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("group", F.coalesce("group", "set_key"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_class = named.join(smallest, "group").select("set_key", "component_id", F.col("group").alias("group_key"))
    return rows.join(of_class, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_key"
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest ``doc_id`` stays.  Documents without words belong
    to no group and stay; rows equal in id and text count as one document.
    """
    found = near_duplicates(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = (
        found.where("n_shingles > 0").groupBy("group_key").agg(first).select("first.row_key")
        .union(found.where("n_shingles = 0").select("row_key").distinct())
    )
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
