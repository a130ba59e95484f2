"""Word vectors, synonyms, similar products and category encodings: invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalog_insights.operators import encoding, text
from catalog_insights.sources import tables


@pytest.fixture(scope="module")
def products(spark, sf001_dir):
    return tables.products(spark, sf001_dir, ["asin", "title", "categories"])


@pytest.fixture(scope="module")
def fitted(products):
    processed = text.processed_products(products)
    # A lower minimum count gives a vocabulary large enough to rank neighbours.
    return processed, text.fit_title_vectors(processed, min_count=20)


def test_title_vectors(fitted):
    processed, vectors = fitted
    vocab = {r["word"] for r in text.title_vocabulary(processed, 20).collect()}
    assert vectors.vocabulary_size == len(vocab) > 10
    rows = vectors.transform(processed).collect()
    assert len(rows) == processed.count()
    for r in rows:
        assert len(r["titleVector"]) == 16 and all(math.isfinite(x) for x in r["titleVector"])
        known = any(t in vocab for t in r["titleArray"])
        assert any(x != 0.0 for x in r["titleVector"]) == known


def test_synonyms_match_brute_force(spark, fitted):
    _, vectors = fitted
    table = {r["word"]: np.array(r["vector"]) for r in vectors.word_vectors(spark).collect()}
    got = text.word_synonyms(vectors, spark, words=("the", "no-such-word"), k=5).collect()
    assert {r["query_word"] for r in got} == {"the"}
    q = table["the"]
    expected = sorted(
        ((w, float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q)))) for w, v in table.items() if w != "the"),
        key=lambda x: (-x[1], x[0]),
    )[:5]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["word"] for r in got] == [w for w, _ in expected]
    assert [r["similarity"] for r in got] == pytest.approx([s for _, s in expected], abs=1e-9)


def test_empty_vocabulary_gives_zero_vectors(spark, products):
    processed = text.processed_products(products)
    vectors = text.fit_title_vectors(processed, min_count=10**9)
    assert vectors.model is None and vectors.vocabulary_size == 0
    assert all(not any(r["titleVector"]) for r in vectors.transform(processed).collect())
    assert text.word_synonyms(vectors, spark).count() == 0


def test_similar_products(fitted):
    processed, vectors = fitted
    emb = vectors.transform(processed)
    query = next(r["asin"] for r in emb.collect() if any(r["titleVector"]))
    got = text.similar_products(emb, query, k=10).collect()
    assert 0 < len(got) <= 10 and query not in {r["asin"] for r in got}
    sims = [r["similarity"] for r in got]
    assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)
    assert text.similar_products(emb, "no-such-product").count() == 0


def test_category_index_and_one_hot_mean(products):
    index = encoding.category_index(products).orderBy("categoryIndex").collect()
    counts = [(r["products"], r["category"]) for r in index]
    assert counts == sorted(counts, key=lambda x: (-x[0], x[1].encode()))
    assert [r["categoryIndex"] for r in index] == [float(i) for i in range(len(index))]
    means = encoding.category_one_hot_mean(products).orderBy("position").collect()
    total = sum(c for c, _ in counts)
    assert [r["mean"] for r in means] == pytest.approx([c / total for c, _ in counts])
    assert sum(r["mean"] for r in means) == pytest.approx(1.0)


def test_pca_projection(products):
    enc = encoding.encode_categories(products, k=15)
    pc = enc.pca.pc.toArray()
    assert np.allclose(pc.T @ pc, np.eye(15), atol=1e-8)
    one_hot = np.array([r["categoryOneHot"].toArray() for r in enc.encoded.select("categoryOneHot").collect()])
    cov = np.cov(one_hot, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1][:15]
    explained = enc.pca.explainedVariance.toArray()
    assert explained == pytest.approx(eig / np.trace(cov), abs=1e-8)
    record = encoding.category_encoding_record(products).first()
    mean_projection = np.array(record["meanVector_categoryPCA"])
    assert mean_projection == pytest.approx(pc.T @ np.array(record["meanVector_categoryOneHot"]), abs=1e-9)


def test_too_few_categories_is_a_clear_error(spark, products):
    few = products.where(F.col("asin") < F.lit("0"))
    with pytest.raises(ValueError, match="at least 15 categories"):
        encoding.encode_categories(few)


def test_custom_word_count_matches_python(spark, sf001_dir):
    from catalog_insights.plans import text as text_jobs
    from compare import duckdb_rows

    got = sorted((r["reviewerID"] or "", r["asin"] or "", r["reviewText_words"])
                 for r in text_jobs.custom_scalar_apply(spark, sf001_dir).collect())
    _, rows = duckdb_rows(sf001_dir, "SELECT reviewerID, asin, reviewText FROM reviews")
    expected = sorted((a or "", b or "", None if t is None else len(t.split())) for a, b, t in rows)
    assert got == expected


def test_similar_products_match_brute_force(spark, fitted):
    processed, vectors = fitted
    emb = vectors.transform(processed)
    rows = [(r["asin"], np.array(r["titleVector"])) for r in emb.collect()]
    query_asin, q = next((a, v) for a, v in rows if v.any())
    expected = sorted(
        ((a, float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q)))) for a, v in rows if a != query_asin and v.any()),
        key=lambda x: (-round(x[1], 12), x[0]),
    )[:10]
    got = text.similar_products(emb, query_asin).orderBy("rank").collect()
    assert [r["similarity"] for r in got] == pytest.approx([s for _, s in expected], abs=1e-9)
