"""Scoring texts with a class-based bigram model.

Words belong to classes (Brown et al., "Class-based n-gram models of natural
language").  A text's probability is the product, over its words, of the
probability that the word's class follows the class before, and that the class
emits this word.  Exchange clustering finds the classes: each item moves to the
class that makes the corpus likeliest, again and again.

First a table of the ``TOP_WORDS`` most frequent words and of all endings gives ``CLASSES`` classes.
With more words these are split further.  Then items move at once, half of them in each turn:
tasks count the classes around each item, and the item goes to the class with the likeliest
surroundings.  A turn that does not make the corpus likelier is undone.

The ``HEAD`` most frequent words are items of their own, the others share ``CELLS`` cells by
their last two bytes and a hash.  So every task holds all items' classes in a few megabytes,
however large the corpus is, and pairs of words are never stored.  Items that occur less than
``MIN_COUNT`` times keep the class of their ending, which tells much of a rare word's language and form.
Counts of words outside of the head are joined; being rare, they have no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.words import Words, as_long, mix, slices, words_of
from catalog_insights.llm.workspace import cut_lineage, map_batches

TOP_WORDS = 511
ENDINGS = 512
ITEMS = 1 + TOP_WORDS + ENDINGS
CLASSES = 64
SWEEPS = 12
MIN_COUNT = 5
MAX_SPLIT = 16
TURNS = 4
HEAD = 1 << 18
CELLS_PER_ENDING = 2048
CELLS = ENDINGS * CELLS_PER_ENDING
MAX_TOKENS = 1 << 21
BLOCK_ITEMS = 4096
ADDED = 0.1
BACKOFF = 5.0
_END = 0


def _endings(words: Words) -> np.ndarray:
    """For each word a number below ``ENDINGS`` from its last two bytes."""
    last = words.data[words.ends - 1].astype(np.int64) | 0x20
    second = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.int64) | 0x20
    return (last * 31 + second * 7919) % ENDINGS


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [words_of(part.column("text")) for part in slices(batch)]
        hashes, first, n = np.unique(np.concatenate([w.hashes for w in found]), return_index=True, return_counts=True)
        endings = np.concatenate([_endings(w) for w in found])[first]
        yield pa.record_batch({"word": as_long(hashes), "ending": endings, "n": n})


class Vocabulary(NamedTuple):
    """The head words' hashes, ascending, with their counts and numbers in the first table."""

    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the head, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def items(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Each word's item: its place in the head, or ``HEAD`` and its cell."""
        at, known = self.find(hashes)
        cell = endings * CELLS_PER_ENDING + (hashes >> np.uint64(20)).astype(np.int64) % CELLS_PER_ENDING
        return np.where(known, at, HEAD + cell)


def _with_ends(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items of all texts, each between two ends, and the positions of the closing ones."""
    return np.concatenate([[_END], np.insert(values, bounds[1:], _END)]), bounds[1:] + np.arange(1, len(bounds))


def _pair_counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ITEMS * ITEMS, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                at, known = vocabulary.find(words.hashes)
                own = 1 + TOP_WORDS + _endings(words)
                numbers, _ = _with_ends(np.where(known, vocabulary.first[at], own) if known.any() else own, words.bounds)
                sums += np.bincount(numbers[:-1] * ITEMS + numbers[1:], minlength=len(sums))
        pairs = np.flatnonzero(sums)
        yield pa.record_batch({"pair": pairs, "n": sums[pairs]})

    return run


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each item, from how often items follow each other.

    Item 0, the end of a text, keeps class 0 for itself.  The gain of a move is the change
    of the sum of n log n over class pairs, less twice that over classes.
    """
    n_items = len(pairs)
    own = 1 + np.arange(n_items) % (classes - 1)
    own[_END] = 0
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    used = np.flatnonzero(pairs.sum(axis=1) + pairs.sum(axis=0))
    for _ in range(sweeps):
        moved = 0
        for item in used[used != _END]:
            member[item] = 0
            after, before, self_pairs = pairs[item] @ member, pairs[:, item] @ member, pairs[item, item]
            old = own[item]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            rows, columns, corner = entropy(table), entropy(table.T), np.diag(table)
            gain = (entropy(table + after) - rows).sum(axis=1) + (entropy(table.T + before) - columns).sum(axis=1)
            gain += entropy(corner + after + before + self_pairs) + entropy(corner)
            gain -= entropy(corner + after) + entropy(corner + before)
            for sums, more in ((table.sum(axis=1), after.sum()), (table.sum(axis=0), before.sum())):
                gain -= entropy(sums + more + self_pairs) - entropy(sums)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            member[item, new], own[item] = 1, new
            moved += new != old
        if not moved:
            break
    return own


def _coded(vocabulary: Vocabulary):
    """Every text as the list of its words' items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                items = vocabulary.items(words.hashes, _endings(words)).astype(np.int32)
                yield pa.record_batch({"items": pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(items))})

    return run


def _item_counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, ending = (batch.column(c).to_numpy() for c in ("word", "ending"))
            yield pa.record_batch({"item": vocabulary.items(word.view(np.uint64), ending), "n": batch.column("n")})

    return run


def _class_rows(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items and classes of many texts in a row, each text between two ends; an end's item is -1."""
    for batch in batches:
        bounds = batch.column("items").offsets.to_numpy().astype(np.int64)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + MAX_TOKENS, "right")) - 1)
            items = batch.column("items").slice(first, last - first).flatten().to_numpy()
            own = bounds[first : last + 1] - bounds[first]
            of_items = np.concatenate([[-1], np.insert(items, own[1:], -1)])
            yield of_items, np.where(of_items < 0, _END, classes[of_items])
            first = last


def _following(classes: np.ndarray, n: int):
    """How often classes follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n * n, np.int64)
        for _, own in _class_rows(batches, classes):
            sums += np.bincount(own[:-1].astype(np.int64) * n + own[1:], minlength=n * n)
        pairs = np.flatnonzero(sums)
        yield pa.record_batch({"pair": pairs, "n": sums[pairs]})

    return run


def _around(classes: np.ndarray, n: int, moving: np.ndarray):
    """How often each class stands behind (from 0) and before (from ``n``) the ``moving`` items.

    Counts of ``BLOCK_ITEMS`` items in a row travel as one compressed row: the steps from key to key, then the counts.
    """
    width = BLOCK_ITEMS * 2 * n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, own in _class_rows(batches, classes):
            at = np.flatnonzero((items >= 0) & moving[items])
            keys = items[at].astype(np.int64) * 2 * n
            keys, counts = np.unique(np.concatenate([keys + own[at + 1], keys + n + own[at - 1]]), return_counts=True)
            blocks, firsts = np.unique(keys // width, return_index=True)
            packed = []
            for block, first, last in zip(blocks, firsts, [*firsts[1:], len(keys)], strict=True):
                steps = np.diff(keys[first:last], prepend=block * width)
                packed.append(pa.compress(np.concatenate([steps, counts[first:last]]).astype(np.uint32).tobytes(), "zstd", asbytes=True))
            sizes = np.diff(np.append(firsts, len(keys)))
            yield pa.record_batch({"block": pa.array(blocks), "size": pa.array(sizes, pa.int64()), "counts": pa.array(packed, pa.binary())})

    return run


def _moved(table: np.ndarray):
    """The likeliest class for every item, given the classes around it; rows come by block."""
    n = len(table)
    smooth = table + ADDED
    fit = np.hstack([np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(smooth / smooth.sum(axis=0)).T])

    def likeliest(block: int, counts: np.ndarray) -> pa.RecordBatch:
        found = np.flatnonzero(counts.any(axis=1))
        gain = counts[found] @ fit.T
        gain[:, _END] = -np.inf
        return pa.record_batch({"item": pa.array(block * BLOCK_ITEMS + found), "class": gain.argmax(axis=1).astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            for block, size, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != current:
                    if current is not None:
                        yield likeliest(current, counts)
                    current, counts = block, np.zeros((BLOCK_ITEMS, 2 * n), np.float32)
                steps, more = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint32).reshape(2, -1)
                counts.ravel()[np.cumsum(steps, dtype=np.int64)] += more
        if current is not None:
            yield likeliest(current, counts)

    return run


def cluster(coded: DataFrame, classes: np.ndarray, n: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Improved ``classes`` of all items in the texts ``coded``, and how often the ``n`` classes follow each other.

    Only ``frequent`` items move.
    """
    entropy = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    best, kept = -np.inf, None
    for turn in range(TURNS + 1):
        found = map_batches(coded, _following(classes, n), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros(n * n)
        table[found.column("pair").to_numpy()] = found.column("n").to_numpy()
        table = table.reshape(n, n)
        likelihood = entropy(table) - entropy(table.sum(axis=0)) - entropy(table.sum(axis=1))
        if likelihood <= best:
            break
        best, kept = likelihood, (classes, table)
        if turn < TURNS:
            moving = frequent & (np.arange(len(classes)) % 2 == turn % 2)
            around = map_batches(coded, _around(classes, n, moving), "block long, size long, counts binary")
            moves = map_batches(around.repartition("block").sortWithinPartitions("block"), _moved(table), "item long, class int").toArrow()
            classes = classes.copy()
            classes[moves.column("item").to_numpy()] = moves.column("class").to_numpy()
    return kept


class Model(NamedTuple):
    """``steps[a, b]``: log10 probability that class b follows a, less that of b's size; ``classes`` are those of all items."""

    vocabulary: Vocabulary
    classes: np.ndarray
    steps: np.ndarray


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                at, known = model.vocabulary.find(words.hashes)
                counts = model.vocabulary.counts[at] if known.any() else np.zeros(len(at))
                every, ends = _with_ends(model.classes[model.vocabulary.items(words.hashes, _endings(words))], words.bounds)
                held = np.where(known, np.log10(counts + ADDED), 0.0)
                steps, held, of_head = (np.concatenate([[0], np.cumsum(x)]) for x in (model.steps[every[:-1], every[1:]], held, known))
                outside = np.concatenate([[0], np.cumsum(~known)])[words.bounds]
                firsts, a, b = np.concatenate([[0], ends[:-1]]), words.bounds[:-1], words.bounds[1:]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": pa.array(b - a + 1),
                    "steps": pa.array(steps[ends] - steps[firsts]), "held": pa.array(held[b] - held[a]),
                    "known": pa.array((of_head[b] - of_head[a]).astype(np.int64)),
                    "rare": pa.ListArray.from_arrays(pa.array(outside, pa.int32()), pa.array(as_long(words.hashes[~known]))),
                })

    return run


def class_scores(docs: DataFrame, held_out: Column, learned: Column) -> DataFrame:
    """Every document's log10 probability under a model of the ``learned`` documents.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens that occur in
    learned documents), ``train_tokens``, ``base_score`` (single words with ``ADDED`` added to each
    count), ``score`` (the class model) and ``perplexity``.  Words are lower-cased; NULL texts are
    empty.  Every row is scored on its own, repeated rows too.  A word that was never seen
    counts as one unknown word of its class.  Without learned documents all words are unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"), learned.alias("learned"))
    training = rows.where("learned").select("text")
    counts = cut_lineage(
        map_batches(training, _word_counts, "word long, ending long, n long")
        .groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))
    )
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    word, n, ending = (top.column(c).to_numpy() for c in ("word", "n", "ending"))
    first = np.where(np.arange(len(word)) < TOP_WORDS, 1 + np.arange(len(word)), 1 + TOP_WORDS + ending)
    order = np.argsort(word.view(np.uint64))
    vocabulary = Vocabulary(word.view(np.uint64)[order], n[order], first[order])

    found = map_batches(training, _pair_counts(vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(ITEMS * ITEMS)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    seeds = exchange(pairs.reshape(ITEMS, ITEMS))

    # At most HEAD + CELLS rows, whatever the number of words.
    held = map_batches(counts.select("word", "ending", "n"), _item_counts(vocabulary), "item long, n long")
    held = held.groupBy("item").agg(F.sum("n").alias("n"), F.count("*").alias("known")).toArrow()
    tokens, distinct = np.zeros((2, HEAD + CELLS))
    for sums, column in ((tokens, "n"), (distinct, "known")):
        sums[held.column("item").to_numpy()] = held.column(column).to_numpy()
    split = min(MAX_SPLIT, max(1, math.isqrt(counts.where(F.col("n") >= MIN_COUNT).count()) // CLASSES))
    n_classes = 1 + (CLASSES - 1) * split
    start = np.concatenate([seeds[vocabulary.first], np.ones(HEAD - len(word), np.int64), np.repeat(seeds[1 + TOP_WORDS :], CELLS_PER_ENDING)])
    start = (1 + (start - 1) * split + mix(np.arange(len(start), dtype=np.uint64)).astype(np.int64) % split).astype(np.int16)
    classes, following = cluster(cut_lineage(map_batches(training, _coded(vocabulary), "items array<int>")), start, n_classes, tokens >= MIN_COUNT)

    n_ends = int(following[:, _END].sum())
    train_tokens, n_distinct = tokens.sum() + n_ends, distinct.sum() + (n_ends > 0)
    emitted = np.log10(np.bincount(classes, tokens, n_classes) + ADDED * (np.bincount(classes, distinct, n_classes) + 1))
    emitted[_END] = 0
    single = (following.sum(axis=0) + 1) / (following.sum() + n_classes)
    steps = np.log10((following + BACKOFF * single) / (following.sum(axis=1, keepdims=True) + BACKOFF)) - emitted

    scored = map_batches(
        rows.drop("learned"), _scores(Model(vocabulary, classes, steps)),
        "doc_id long, held_out boolean, n_tokens long, steps double, held double, known long, rare array<long>",
    )
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more"), F.count("n").alias("found"))
    )
    emission = F.col("held") + F.coalesce("more", F.lit(0.0))
    size = float(np.log10(train_tokens + ADDED * (n_distinct + 1)))
    end = float(np.log10(n_ends + ADDED))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0)) + int(n_ends > 0)).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (emission + end - F.col("n_tokens") * size).alias("base_score"),
        (F.col("steps") + emission).alias("score"),
        F.pow(F.lit(10.0), -(F.col("steps") + emission) / F.col("n_tokens")).alias("perplexity"),
    )
