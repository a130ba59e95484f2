"""Similar titles found in cells, against a comparison of all products."""

import os

import numpy as np
import pyarrow as pa
import pytest

from catalog_insights.operators.similar_titles import _compared, similar_titles
from catalog_insights.plans import jobs


def check(rows, top=10):
    """Lists are right and sorted; returns how many of the listed products a full comparison would also allow."""
    vectors = np.array([r["titleVector"] for r in rows], float).reshape(len(rows), -1)
    length, place = np.linalg.norm(vectors, axis=1), {r["asin"]: i for i, r in enumerate(rows)}
    usable = length > 0
    good = listed = 0
    for i, r in enumerate(rows):
        assert len(r["similar"]) == len(r["similarity"]) == (min(top, usable.sum() - 1) if usable[i] else 0)
        if not usable[i]:
            continue
        others = [place[a] for a in r["similar"]]
        assert len(set(others)) == len(others) and i not in others and usable[others].all()
        cosines = np.where(usable, vectors @ vectors[i] / np.maximum(length * length[i], 1e-300), -np.inf)
        assert np.allclose(cosines[others], r["similarity"], atol=1e-6) and (np.diff(r["similarity"]) <= 1e-12).all()
        cosines[i] = -np.inf
        edge = np.sort(cosines)[-min(top, usable.sum() - 1)] if others else 0
        good, listed = good + (cosines[others] >= edge - 1e-6).sum(), listed + len(others)
    return good / max(listed, 1)


def test_lists_of_made_up_vectors(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(40, 16))
    rows = [(f"p{i:05}", (middles[i % 40] + 0.4 * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(f"same{i:04}", [1.0] + [0.0] * 15) for i in range(900)] + [(f"zero{i}", [0.0] * 16) for i in range(30)]
    found = similar_titles(spark.createDataFrame(rows, "asin string, titleVector array<double>")).collect()
    assert len(found) == len(rows) and check(found) >= 0.9


def test_a_searching_vector_sends_one_row_for_a_block():
    vectors = np.array([[1, 0], [0, 1], [0.6, 0.8]], np.float32)
    block = {"ids": [[0, 1, 2]], "vectors": [vectors.tobytes()], "other_ids": [[0, 1, 2]], "other_vectors": [vectors.tobytes()]}
    (found,) = _compared(3)([pa.RecordBatch.from_pydict(block)])
    rows = [(r["id"], {i: round(s, 6) for i, s in zip(r["near"], r["similarity"], strict=True)}) for r in found.to_pylist()]
    assert rows == [(0, {1: 0.0, 2: 0.6}), (1, {0: 0.0, 2: 0.8}), (2, {0: 0.6, 1: 0.8})]


@pytest.mark.parametrize("n", [0, 1, 2, 7])
def test_few_products_list_all_others(spark, n):
    rows = [(f"p{i}", [float(i // 2 + 1), 1.0]) for i in range(n)] + [("zero", [0.0, 0.0])]
    found = similar_titles(spark.createDataFrame(rows, "asin string, titleVector array<double>")).collect()
    assert len(found) == n + 1 and check(found) in (0, 1)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_lists_of_the_catalogue(spark, scratch_dir, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = jobs.similar_titles(spark, folder, f"{scratch_dir}/similar").collect()
    assert spark.read.parquet(f"{scratch_dir}/similar").count() == len(rows)
    recall = check(rows)
    assert recall >= 0.9 or not any(any(r["titleVector"]) for r in rows)
