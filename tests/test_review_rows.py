"""Latest and most helpful reviews, and products with common reviewers, on small made-up tables with one hot key."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from catalog_insights.operators import baskets, review_rows

NAN = float("nan")
SCHEMA = ("reviewerID string, asin string, reviewerName string, helpful string, reviewText string, "
          "overall double, summary string, unixReviewTime double, reviewTime string")


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def random_reviews(n, seed=1):
    """A third of the rows belongs to one product, another third to one reviewer."""
    rng = random.Random(seed)
    pick = lambda *values: rng.choice(values)
    rows = []
    for i in range(n):
        reviewer = "busy" if i % 3 == 0 else pick(None, *(f"r{k}" for k in range(12)))
        asin = "hot" if i % 3 == 1 else pick(None, *(f"p{k}" for k in range(25)))
        rows.append((reviewer, asin, pick(None, "n"), pick("[1, 2]", "[3,3]", "[0, 4]", "junk", None), pick("", "a", "é", None),
                     pick(1.0, 5.0, NAN, None), pick("s", None), pick(0.0, 86400.0, NAN, None), pick("x", None)))
    return rows


def key(v):
    return repr(v)


def rank(v):
    """NULL, NaN, then numbers or texts."""
    return (0, 0) if v is None else (1, 0) if v != v else (2, v)


def test_latest_reviews_equal_a_plain_choice_and_stay_when_repeated(spark):
    rows = random_reviews(900)
    best = {}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            version = tuple(rank(r[i]) for i in (7, 5, 3, 4, 6, 2, 8))
            best[r[:2]] = max(best.get(r[:2], (version, r)), (version, r), key=lambda x: x[0])
    found = review_rows.latest_reviews(table(spark, rows))
    expected = sorted(map(key, (r for _, r in best.values())))
    assert sorted(key(tuple(r)) for r in found.collect()) == expected
    again = review_rows.latest_reviews(found.union(table(spark, rows[:200])).repartition(3))
    assert sorted(key(tuple(r)) for r in again.collect()) == expected


def test_most_helpful_reviews_equal_a_plain_choice(spark):
    rows = random_reviews(900, 2)
    votes = {"[1, 2]": (1, 2), "[3,3]": (3, 3)}
    per_product = {}
    for r in {repr(r): r for r in rows}.values():
        if r[3] in votes and r[1] not in (None, "p1"):
            rating = None if r[5] != r[5] else r[5]
            per_product.setdefault(r[1], []).append((r[0], rating, *votes[r[3]], r[6], r[4]))
    expected = []
    for asin, found in per_product.items():
        found.sort(key=lambda r: (-r[2], r[3], *(rank(r[i]) for i in (0, 1, 4, 5))))
        expected += [(asin, i, *r) for i, r in enumerate(found[:10], 1)]
    products = spark.createDataFrame([("hot",), *((f"p{k}",) for k in range(25) if k != 1)], "asin string")
    found = review_rows.most_helpful_reviews(table(spark, rows), products)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_products_with_common_reviewers_equal_all_pairs(spark):
    rows = random_reviews(900, 3) + [("busy", f"q{k}", *[None] * 7) for k in range(60)]
    known = {"hot", *(f"p{k}" for k in range(24)), *(f"q{k}" for k in range(60))}
    baskets_of = {}
    for r in rows:
        if r[0] is not None and r[1] in known:
            baskets_of.setdefault(r[0], set()).add(r[1])
    counts = Counter(p for items in baskets_of.values() for p in itertools.permutations(items, 2))
    expected = []
    for asin in known:
        partners = sorted((-n, b) for (a, b), n in counts.items() if a == asin)
        expected += [(asin, i, b, -n) for i, (n, b) in enumerate(partners[:10], 1)]
    products = spark.createDataFrame([(k,) for k in known], "asin string")
    found = baskets.also_reviewed_products(table(spark, rows), products)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Small blocks give the same counts as whole baskets.
    pairs = baskets.reviewed_products(table(spark, rows), products)
    cut = baskets.shared_reviewer_counts(pairs, block_products=7)
    assert {(r["a"], r["b"]): r["shared_reviewers"] for r in cut.collect()} == {p: n for p, n in counts.items() if p[0] < p[1]}


def test_rows_equal_but_for_a_missing_text_stay_apart(spark):
    rows = [("r", "p", None, None, text, 1.0, None, None, None) for text in ("", None, "", None, "a")]
    kept = review_rows.distinct_reviews(table(spark, rows), ["reviewerID", "asin", "overall"])
    assert kept.count() == 3 and kept.agg(F.count_distinct("rest")).first()[0] == 3
