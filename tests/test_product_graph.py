"""Importance in the product graph and rules of what is bought together, against plain computations."""

import itertools
import random

import numpy as np
import pytest

from catalog_insights.operators import baskets, graph
from catalog_insights.sources import tables

SCHEMA = "asin string, related map<string,array<string>>"


def exact_importance(lists):
    """Solves the equations of all products at once."""
    keys = sorted(lists)
    links = {q: {p for names in (lists[q] or {}).values() for p in names or [] if p in lists and p != q} for q in keys}
    n = len(keys)
    m = np.zeros((n, n))
    for j, q in enumerate(keys):
        for i, p in enumerate(keys):
            m[i, j] = (p in links[q]) / len(links[q]) if links[q] else 1 / n
    x = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {p: (x[i], sum(p in out for out in links.values())) for i, p in enumerate(keys)}


def check_importance(products, lists):
    found = {r["asin"]: (r["importance"], r["links_in"]) for r in graph.product_importance(products).collect()}
    expected = exact_importance(lists)
    assert found.keys() == expected.keys()
    assert all(n == expected[p][1] and abs(v / expected[p][0] - 1) < 1e-3 for p, (v, n) in found.items())
    assert not found or abs(sum(v for v, _ in found.values()) - 1) < 1e-9


def test_importance_solves_its_equations(spark):
    rng = random.Random(2)
    names = [f"p{i}" for i in range(60)]
    lists = {p: {"also_viewed": rng.choices([*names[:20], "gone", None, p], k=rng.randint(0, 6)), "x": ["p0"]} for p in names[:50]}
    lists |= {p: None for p in names[50:]}
    check_importance(spark.createDataFrame(list(lists.items()), SCHEMA), lists)
    # A chain into a pair that only link to each other keeps importance for long.
    slow = {"a": {"r": ["b"]}, "b": {"r": ["c"]}, "c": {"r": ["b"]}, "d": {"r": ["a"]}}
    check_importance(spark.createDataFrame(list(slow.items()), SCHEMA), slow)


def test_importance_without_links_or_products(spark):
    check_importance(spark.createDataFrame([("a", None), ("b", {})], SCHEMA), {"a": None, "b": {}})
    assert graph.product_importance(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_importance_of_the_catalogue(spark, request, folder):
    products = tables.products(spark, request.getfixturevalue(folder), ["asin", "related"])
    check_importance(products, {r["asin"]: r["related"] for r in products.collect()})


def plain_rules(lists):
    sets = [frozenset(x for x in names if x is not None) for names in lists if names]
    sets = [s for s in sets if s]
    least, counts, size = max(5, -(-len(sets) * 5 // 1000)), {}, 1
    items = {frozenset([x]) for s in sets for x in s}
    while items:
        held = {c: sum(c <= s for s in sets) for c in items}
        held = {c: n for c, n in held.items() if n >= least}
        counts |= held
        size += 1
        items = {a | b for a, b in itertools.combinations(held, 2) if len(a | b) == size}
    rows = {}
    for s, n in counts.items():
        for x in s if len(s) > 1 else ():
            confidence = n / counts[s - {x}]
            rows[tuple(sorted(s - {x})), x] = (n, n / len(sets), confidence, confidence / (counts[frozenset([x])] / len(sets)))
    return rows


def check_rules(products, lists):
    found = {(tuple(r["antecedent"]), r["consequent"]): tuple(r)[2:] for r in baskets.also_bought_rules(products).collect()}
    expected = plain_rules(lists)
    assert found.keys() == expected.keys()
    assert all(np.allclose(v, expected[k]) for k, v in found.items())
    return found


def test_rules_equal_a_count_of_all_sets(spark):
    rng = random.Random(4)
    lists = [rng.choices([*"abcdefgh", None], k=rng.randint(0, 6)) for _ in range(150)] + [["a", "b", "c", "d"]] * 20 + [None, [None]]
    rows = [(f"p{i}", {"also_bought": names, "also_viewed": ["z"] * 9}) for i, names in enumerate(lists)] + [("n", None)]
    assert max(len(a) for a, _ in check_rules(spark.createDataFrame(rows, SCHEMA), lists)) >= 2
    assert check_rules(spark.createDataFrame([("n", None)], SCHEMA), []) == {}


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_rules_of_the_catalogue(spark, request, folder):
    products = tables.products(spark, request.getfixturevalue(folder), ["asin", "related"])
    check_rules(products, [(r["related"] or {}).get("also_bought") for r in products.collect()])
