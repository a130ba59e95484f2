"""Document quality: random Fourier features on text statistics, ridge regression, isotonic calibration.

Every text is summarised by ``STATISTICS``: shares of kinds of characters, word and
line lengths, repetition.  Random cosine features of them approximate a Gaussian
kernel (Rahimi and Recht, "Random features for large-scale kernel machines"), so
that a linear ridge fit separates classes that are not linearly separable.  The fit
needs only sums over rows (normal equations), which partitions add up on their own.
Rows are in ``FOLDS`` folds: leaving out a fold's sums gives scores for rows the
model has not seen, on which isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.words import slices, text_bytes, windows, words_of
from catalog_insights.llm.workspace import cut_lineage, map_batches

FEATURES = 256
FOLDS = 4
RIDGE = 1e-3
SEED = 17
MAX_TRAINING_ROWS = 400_000
FIT_PARTITIONS = 16
_BYTES = np.arange(256)
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128,
    _BYTES == 10,
    *(np.isin(_BYTES, list(s)) for s in (b".", b",", b"!?", b"#*$%&@^~=+", b"|\\/_<>{}[]", b"\"'()-:;")),
]
STATISTICS = len(_KINDS) + 9


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each text; all finite, also for NULL and empty texts."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    sizes, counts = np.diff(offsets), np.diff(words.bounds)
    n_bytes, n_words = np.maximum(sizes, 1), np.maximum(counts, 1)
    columns = []
    for kind in _KINDS:
        held = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        columns.append((held[offsets[1:]] - held[offsets[:-1]]) / n_bytes)
    lines = columns[4] * n_bytes + 1

    def share(flags: np.ndarray) -> np.ndarray:
        held = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        held = np.pad(held, (0, max(0, len(words.hashes) + 1 - len(held))), mode="edge")
        return (held[words.bounds[1:]] - held[words.bounds[:-1]]) / n_words

    lengths = words.ends - words.starts
    pairs = windows(words.hashes, 2)
    distinct = np.zeros((len(texts), 2))
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        if b > a:
            distinct[i] = len(np.unique(words.hashes[a:b])), len(np.unique(pairs[a : b - 1]))
    columns += [
        np.log1p(sizes), np.log1p(counts), np.log1p(sizes / n_words), np.log1p(counts / lines),
        distinct[:, 0] / n_words, distinct[:, 1] / n_words, share(lengths <= 2), share(lengths >= 12),
        share(words.hashes[1:] == words.hashes[:-1]),
    ]
    return np.stack(columns, axis=1)


def _as_lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))


def _as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "stats": _as_lists(text_statistics(part.column("text")))})


def summarised(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` for every row, computed once."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return cut_lineage(map_batches(rows, _summaries, "doc_id long, stats array<double>"))


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random cosine features of standardised statistics, and a constant."""
        rng = np.random.default_rng(SEED)
        turn = rng.normal(size=(len(self.mean), FEATURES)) / np.sqrt(len(self.mean))
        phase = rng.uniform(0, 2 * np.pi, FEATURES)
        spread = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(spread @ turn + phase) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.scores, self.probabilities)


def _equations(model: Model):
    """Sums of x x', x y and y per fold, over this partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_as_matrix(batch.column("stats"), len(model.mean)))
            y, fold = batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                own = x[fold == k]
                sums[k] += own.T @ np.hstack([own, y[fold == k][:, None]])
        yield pa.record_batch({"sums": pa.array([sums.tobytes()])})

    return run


def _solve(sums: np.ndarray) -> np.ndarray:
    rows = max(sums[-1, -2], 1.0)
    return np.linalg.solve(sums[:, :-1] + RIDGE * rows / FEATURES * np.eye(len(sums)), sums[:, -1])


def _unseen_scores(model: Model, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(_as_matrix(batch.column("stats"), len(model.mean)))
            score = np.einsum("ij,ij->i", x, weights[batch.column("fold").to_numpy()])
            yield pa.record_batch({"score": pa.array(np.round(score, 3)), "label": batch.column("label")})

    return run


def isotonic(scores: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit to means at ascending scores: the pools' mean scores and values."""
    pools: list[list[float]] = []
    for s, m, n in zip(scores, means, counts, strict=True):
        pools.append([s * n, m * n, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit(summaries: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels`` (``doc_id``, ``label`` 0 or 1) on the statistics from ``summarised``.

    Repeated labels of a document are averaged; NULLs are skipped.  Beyond
    ``MAX_TRAINING_ROWS`` labelled documents, a sample of about that size (by hash of the
    id) is used.  Without any label every document gets 0.5.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    known = summaries.join(labels, "doc_id").select("stats", "label", F.xxhash64("doc_id").alias("h"))
    known = cut_lineage(known)
    n = known.count()
    if not n:
        ends = np.array([0.0, 1.0])
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), ends, np.array([0.5, 0.5]))
    share = min(1.0, MAX_TRAINING_ROWS / n)
    train = known.where(F.pmod("h", F.lit(1_000_003)) < share * 1_000_003).select(
        "stats", "label", F.pmod(F.shiftright("h", 32), F.lit(FOLDS)).alias("fold")
    )
    moments = train.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    mean, deviation = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    model = Model(mean, np.maximum(deviation, 1e-6), np.zeros(0), np.zeros(0), np.zeros(0))
    train = train.repartition(FIT_PARTITIONS)
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for row in map_batches(train, _equations(model), "sums binary").toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(sums.shape)
    total = sums.sum(axis=0)
    without = np.stack([_solve(total - own) for own in sums])
    points = (
        map_batches(train, _unseen_scores(model, without), "score double, label double")
        .groupBy("score").agg(F.avg("label"), F.count("*")).orderBy("score").collect()
    )
    scores, probabilities = isotonic(*np.array(points, dtype=float).T)
    return model._replace(weights=_solve(total), scores=scores, probabilities=probabilities)


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probability(_as_matrix(batch.column("stats"), len(model.mean)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return run


def score(summaries: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: the probability of label 1."""
    return map_batches(summaries, _scored(model), "doc_id long, score double")


def _accepted(model: Model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                probability = model.probability(text_statistics(part.column("text")))
                yield part.filter(pa.array(probability >= threshold))

    return run


def accepted(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``; all columns are kept.

    Texts are scored where they are read, so nothing is shuffled.
    """
    rows = docs.select("text", F.struct("*").alias("doc"))
    return map_batches(rows, _accepted(model, threshold), rows.schema).select("doc.*")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model of ``labels`` (``doc_id``, ``label``) takes for bad ones."""
    return accepted(docs, fit(summarised(docs), labels))
