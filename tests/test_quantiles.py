"""Exact distributed quantiles against NumPy on hand-built and random values."""

import math
import random

import numpy as np
import pytest

from catalog_insights.operators.stats import describe_measures, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.3, 0.5, 0.7, 0.75, 0.9, 1.0]
NAMES = [f"q{i}" for i in range(len(PROBS))]


def lower_quantile(values, p):
    s = sorted(values)
    n = len(s)
    for i, v in enumerate(s, start=1):
        if i * 10**9 >= round(p * 10**9) * n:
            return v


@pytest.mark.parametrize("seed,n,distinct", [(1, 1, 5), (2, 2, 5), (3, 57, 4), (4, 400, 1000), (5, 1000, 30)])
def test_exact_quantiles_match_numpy(spark, seed, n, distinct):
    rng = random.Random(seed)
    rows = []
    for g in ("a", "b"):
        for _ in range(n):
            rows.append((g, float(rng.randrange(distinct)) / 4))
    rows += [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    linear = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, NAMES, ["g"], "linear", buckets=8).collect()}
    lower = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, NAMES, ["g"], "lower", buckets=8).collect()}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        for p, name in zip(PROBS, NAMES):
            assert linear[g][name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
            assert lower[g][name] == lower_quantile(vals, p)


def test_ungrouped_and_empty(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (10,)], "v bigint")
    row = exact_quantiles(df, "v", [0.5], ["m"], interpolation="linear").first()
    assert row["m"] == 2.5
    row = exact_quantiles(df, "v", [0.5], ["m"], interpolation="lower").first()
    assert row["m"] == 2.0
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5], ["m"]).count() == 0


def test_describe_measures_keeps_empty_measures(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "x double, y double")
    rows = {r["measure"]: r for r in describe_measures(df, ["x", "y"]).collect()}
    assert rows["x"]["count"] == 3 and rows["x"]["q50"] == 2.0 and rows["x"]["std"] == pytest.approx(1.53, abs=1e-9)
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None and rows["y"]["q25"] is None
