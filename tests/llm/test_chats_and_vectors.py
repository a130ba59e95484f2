"""Chat windows are read back exactly; vector search equals brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from catalog_insights.llm import chat_windows, vector_search

CONTROL = "</s>[INST] ok [/INST] <|im_end|>\n <\\/s> <<SYS>> a < b"


def test_windows_round_trip(spark):
    # Made-up chats: a long one with a system turn, and odd rows.
    rng = random.Random(1)
    long = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", "w " * rng.randint(1, 400) + CONTROL) for i in range(1, 60)]
    odd = [(2, 0, "user", None), (2, 1, "assistant", CONTROL), (2, 1, "assistant", CONTROL), (3, None, None, "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    windows = chat_windows.windows(turns, budget=900, history=100)
    read = {r["conv_id"]: r for r in chat_windows.read_windows(windows).collect()}
    for conv in (1, 2, 3, None):
        said = [(r or "", t or "") for c, _, r, t in long + odd if c == conv]
        assert [tuple(t) for t in read[conv]["turns"]] == said
        assert read[conv]["learned"] == [t for r, t in said if r == "assistant"]
    cut = windows.where("conv_id = 1").collect()
    assert len(cut) > 5 and all("be kind" in w["text"] for w in cut)
    assert all(len(w["text"]) / 4 <= 1.1 * 900 for w in cut)
    assert chat_windows.windows(turns.limit(0)).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8)).astype(np.float32)]
    rows = list(enumerate(vectors)) + [(1000 + i, vectors[0]) for i in range(40)] + [(7, vectors[7])]
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (None, vectors[1]), (2003, [1.0]), (2004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    ids, x = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows]) * 256)
    expected = []
    for i in np.flatnonzero(ids % 50 == 0):
        score = x @ x[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        expected += [(int(ids[i]), k + 1, int(ids[j]), int(score[j])) for k, j in enumerate(best)]
    is_query = F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False))
    assert sorted(map(tuple, vector_search.nearest(table, is_query).collect())) == sorted(expected)
    assert vector_search.nearest(table.limit(0), is_query).count() == 0
