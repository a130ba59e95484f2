"""Near words, forms and roots equal a comparison of all words."""

import random

from catalog_insights.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts):
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, rows = {}, []
    for w, n in kept.items():
        near = [v for v in kept if one_edit(w, v)]
        best = min(near, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best is not None and kept[best] >= 10 * n else None
        rows.append((w, n, len(near)))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return sorted((w, forms[w], root(w), n, near, kept.get(forms[w])) for w, n, near in rows)


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up words: few letters, so that many are near each other, and some longer than the trie is deep.
    rng = random.Random(3)
    words = {"".join(rng.choices("aé", k=rng.randint(6, 9))) for _ in range(250)} | {"a" * n for n in range(5, 45)}
    for n in (30, 31, 32, 33, 34, 60):
        long = "".join(rng.choices("abcde", k=n))
        for at in (0, 1, n // 2 - 1, n // 2, n - 1):
            words |= {long, long[:at] + long[at + 1 :], long[:at] + "z" + long[at:], long[:at] + "z" + long[at + 1 :]}
    counts = {w: rng.choice([1, 2, 2, 3, 25, 300]) for w in sorted(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = spelling.variants(spark.createDataFrame(rows, "word string"))
    assert sorted(map(tuple, found.collect())) == expected(counts)


def test_runs_are_whole_and_odd_texts_give_none(spark):
    texts = [(1, None), (2, ""), (3, "short Éternité, ABCDEFGH1ijklmnop-qĀrstuvwx"), (None, "x" * 300_000)]
    docs = spark.createDataFrame([(*r, "a", 1) for r in texts], "doc_id long, text string, run string, level int")
    found = {(r["doc_id"], r["run"]) for r in spelling.letter_runs(docs).collect()}
    assert found == {(3, "Éternité"), (3, "abcdefgh"), (3, "ijklmnop"), (3, "rstuvwx"), (None, "x" * 300_000)}
    assert spelling.variants(docs.limit(0).withColumnRenamed("text", "word")).count() == 0
