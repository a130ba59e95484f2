"""Toxicity: a logistic classifier that gives the same score whichever group of people a text names.

A text is described by its words and the beginnings of its words, which also meet
inflected and compound words.  A filter on words alone learns from skewed examples
that naming a group is toxic in itself.  So every labelled text that names one is also
taken with the names swapped for others of the same kind, and the fit pays for every
difference between the two scores ("counterfactual logit pairing", Garg et al. 2019).

The fit takes Newton steps.  Each needs only sums over rows, which tasks add up
on their own; the driver solves equations of ``FEATURES`` unknowns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.words import ALPHANUMERIC, hash_runs, mix, slices, words_of
from catalog_insights.llm.workspace import cut_lineage, map_batches

#: Names of groups of people; within a line, each can stand for any other.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists catholics protestants",
    "muslim christian jewish hindu buddhist atheist catholic protestant",
    "africans asians europeans americans mexicans arabs indians chinese",
    "african asian european american mexican arab indian",
    "gay lesbian bisexual transgender straight heterosexual",
    "immigrants refugees foreigners locals natives",
    "black white latino hispanic",
    "blind deaf disabled autistic",
    "frauen männer mädchen jungen",
    "muslime christen juden hindus buddhisten atheisten",
    "femmes hommes filles garçons",
    "musulmans chrétiens juifs hindous bouddhistes athées",
    "mujeres hombres niñas niños",
    "musulmanes cristianos judíos hindúes budistas ateos",
]
#: Swapped versions of each labelled text that names a group.
SWAPS = 3
#: What a squared score difference of one costs, in log losses.
PAIR_WEIGHT = 10.0
MAX_TRAINING_ROWS = 200_000
BUCKETS = 1 << 18
PREFIXES = (3, 4, 5, 6, 7)
FEATURES = 512
MIN_DOCUMENTS = 3
RIDGE = 1.0
FIT_PARTITIONS = 16
MAX_STEPS = 15

_GROUPS = [line.split() for line in IDENTITY_TERMS]
_OTHERS = {term: (group, i) for group in reversed(_GROUPS) for i, term in enumerate(group)}
_NAMED = rf"(?i)\b(?:{'|'.join(sorted(_OTHERS))})\b"


def swapped(text: str, shift: int) -> str:
    """``text`` with every identity term replaced by the one ``shift`` places after it in its line; capitals stay."""

    def other(match: re.Match) -> str:
        # Unusual letters such as the long s also match, but are in no list.
        group, i = _OTHERS.get(match[0].lower(), ([match[0]], 0))
        term = group[(i + shift) % len(group)]
        return term.capitalize() if match[0][0].isupper() else term

    return re.sub(_NAMED, other, text)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which text has which feature: two equally long arrays of text numbers and buckets, without repeats.

    Words and their first ``PREFIXES`` bytes fall into buckets by hash, and into another
    bucket if they make up a hundredth of a text and occur twice.
    """
    words = words_of(texts, ALPHANUMERIC)
    counts = np.diff(words.bounds)
    text, sizes = np.repeat(np.arange(len(texts), dtype=np.uint64), counts), words.ends - words.starts
    hashes, owners = [words.hashes], [text]
    for n in PREFIXES:
        longer = sizes > n
        starts = words.starts[longer]
        hashes.append(hash_runs(words.data, starts, starts + n) + np.uint64(n))
        owners.append(text[longer])
    buckets = mix(np.concatenate(hashes)) % np.uint64(BUCKETS)
    held, times = np.unique(np.concatenate(owners) * np.uint64(BUCKETS) + buckets, return_counts=True)
    owner, bucket = (held // np.uint64(BUCKETS)).astype(np.int64), held % np.uint64(BUCKETS)
    often = (times >= 2) & (100 * times >= counts[owner])
    dense = mix(bucket[often] + np.uint64(BUCKETS)) % np.uint64(BUCKETS)
    both = np.unique(np.concatenate([held, owner[often].astype(np.uint64) * np.uint64(BUCKETS) + dense]))
    return (both // np.uint64(BUCKETS)).astype(np.int64), (both % np.uint64(BUCKETS)).astype(np.int32)


def _lists(texts: pa.Array) -> pa.Array:
    owner, bucket = features(texts)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and a row without label for each pair of a text and a swapped version."""
    for batch in batches:
        for part in slices(batch):
            texts = pc.fill_null(part.column("text"), "")
            held = _lists(texts)
            yield pa.record_batch({"label": part.column("label"), "has": held, "other": pa.nulls(len(texts), held.type)})
            named = pc.indices_nonzero(pc.match_substring_regex(texts, _NAMED))
            for shift in range(1, SWAPS + 1) if len(named) else ():
                others = _lists(pa.array([swapped(t, shift) for t in texts.take(named).to_pylist()]))
                yield pa.record_batch({"label": pa.nulls(len(named), pa.float64()), "has": held.take(named), "other": others})


class Model(NamedTuple):
    """``weights`` of the features in ``buckets`` (ascending), the constant last."""

    buckets: np.ndarray
    weights: np.ndarray

    def matrix(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """1 where a row has a feature, and a column of ones."""
        x = np.zeros((n, len(self.buckets) + 1))
        x[:, -1] = 1
        if len(self.buckets):
            at = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1)
            known = self.buckets[at] == buckets
            x[rows[known], at[known]] = 1
        return x

    def of_lists(self, lists: pa.Array) -> np.ndarray:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        return self.matrix(np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False), len(lists))

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.matrix(*features(texts), len(texts)) @ self.weights))


def _step_sums(model: Model):
    """This partition's second and first derivatives of the loss at the model's weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.weights)
        sums = np.zeros((size, size + 1))
        for batch in batches:
            x, y = model.of_lists(batch.column("has")), batch.column("label").to_numpy(zero_copy_only=False)
            pair = np.isnan(y)
            d = (model.of_lists(batch.column("other")) - x)[pair]
            x, y = x[~pair], y[~pair]
            p = 1 / (1 + np.exp(-x @ model.weights))
            sums[:, :-1] += (x * (p * (1 - p))[:, None]).T @ x + 2 * PAIR_WEIGHT * d.T @ d
            sums[:, -1] += x.T @ (p - y) + 2 * PAIR_WEIGHT * d.T @ (d @ model.weights)
        yield pa.record_batch({"sums": pa.array([sums.tobytes()])})

    return run


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels`` (``doc_id``, ``label`` 0 or 1) on the texts of ``docs``.

    Repeated labels of a document are averaged; NULLs are skipped.  Beyond
    ``MAX_TRAINING_ROWS`` labelled documents, a sample of about that size (by hash of the id)
    is used, which is therefore small enough to broadcast.  The ``FEATURES`` buckets that
    tell the labels apart best, by a chi-squared test, take part.  Without any label, every text gets 0.25.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    share = min(1.0, MAX_TRAINING_ROWS / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "label")
    rows = cut_lineage(map_batches(known, _examples, "label double, has array<int>, other array<int>"))
    n, toxic = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    expected = F.col("n") * (toxic / max(n, 1))
    ranked = (
        rows.where("label is not null").select("label", F.explode("has").alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= MIN_DOCUMENTS)
        .withColumn("chi", (F.col("toxic") - expected) ** 2 / (expected * (1 - F.col("n") / (n + 1)) + 1e-9))
    )
    best = sorted(r["bucket"] for r in ranked.orderBy(F.desc("chi"), "bucket").limit(FEATURES).collect())
    chosen = F.array(*map(F.lit, best)).cast("array<int>")
    cut = rows.select("label", *(F.array_intersect(c, chosen).alias(c) for c in ("has", "other")))
    cut = cut_lineage(cut.repartition(FIT_PARTITIONS))
    weights = np.zeros(len(best) + 1)
    weights[-1] = np.log((toxic + 0.5) / (n - toxic + 1.5))
    model = Model(np.array(best, np.int64), weights)
    ridge = np.append(np.full(len(best), RIDGE), 1e-3)
    for _ in range(MAX_STEPS if n else 0):
        sums = np.zeros((len(ridge), len(ridge) + 1))
        for row in map_batches(cut, _step_sums(model), "sums binary").toLocalIterator():
            sums += np.frombuffer(row["sums"]).reshape(sums.shape)
        step = np.linalg.solve(sums[:, :-1] + np.diag(ridge), sums[:, -1] + ridge * model.weights)
        model = model._replace(weights=model.weights - step)
        if np.abs(step).max() < 1e-3:
            break
    return model


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(model.probability(part.column("text")))})

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: the probability that its text is toxic; NULL texts count as empty."""
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _scored(model), "doc_id long, score double")
