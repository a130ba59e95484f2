"""Approximate jobs stay within their stated error bounds (checked by brute force)."""

from bisect import bisect_left, bisect_right

import pytest

from catalog_insights.plans import products as product_jobs
from catalog_insights.plans import reviews as review_jobs
from compare import duckdb_rows


def rank_ok(sorted_values, value, p, tolerance):
    """Some 1-based rank that ``value`` holds in ``sorted_values`` lies within tolerance of p*n."""
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= tolerance * n


@pytest.mark.parametrize("scale", ["sf001_dir", "odd_dir"])
def test_distinct_counts(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = review_jobs.distinct_reviewers_approx(spark, d).first()
    _, exact = duckdb_rows(d, "SELECT count(DISTINCT reviewerID), count(DISTINCT asin) FROM reviews")
    for approx, truth in zip((got["reviewers_approx"], got["products_approx"]), exact[0]):
        assert abs(approx - truth) <= (1 if truth < 20 else 0.05 * truth)


@pytest.mark.parametrize("scale", ["sf001_dir", "odd_dir"])
def test_reviewers_per_product(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = {r["asin"]: r["reviewers_approx"] for r in review_jobs.product_reviewer_counts_approx(spark, d).collect()}
    _, exact = duckdb_rows(d, "SELECT asin, count(DISTINCT reviewerID) FROM reviews WHERE asin IS NOT NULL GROUP BY asin")
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= max(1, 0.1 * exact[a]) for a in exact)


@pytest.mark.parametrize("scale", ["sf001_dir", "odd_dir"])
def test_reviewer_summary_quartiles(spark, request, scale):
    d = request.getfixturevalue(scale)
    approx = {r["measure"]: r for r in review_jobs.reviewer_summary_approx(spark, d).collect()}
    exact = {r["measure"]: r for r in review_jobs.reviewer_summary(spark, d).collect()}
    profiles = review_jobs.reviewer_profiles(spark, d).collect()
    for measure, row in approx.items():
        for stat in ("count", "mean", "std", "min", "max"):
            assert row[stat] == exact[measure][stat]
        values = sorted(float(p[measure]) for p in profiles if p[measure] is not None)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            candidates = {v for v in values if round(v, 2) == pytest.approx(row[name], abs=0.0051)}
            assert any(rank_ok(values, v, p, 0.01) for v in candidates), (measure, name)


@pytest.mark.parametrize("scale", ["sf001_dir", "odd_dir"])
def test_price_deciles(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = product_jobs.price_quantiles_approx(spark, d).orderBy("quantile").collect()
    _, prices = duckdb_rows(d, "SELECT DISTINCT ON (asin) price FROM products WHERE price IS NOT NULL")
    values = sorted(p for (p,) in prices)
    assert [r["quantile"] for r in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    assert all(rank_ok(values, r["price"], r["quantile"], 0.01) for r in got)
