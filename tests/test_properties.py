"""Properties: one row per product, imputation keeps present values, results survive repartitioning,
and per-product ratings equal a plain Python computation on random small tables."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_insights.operators import features, graph, quality, reviewers
from catalog_insights.sources import tables
from catalog_insights.sources.tables import distinct_products
from fixtures import products_df, reviews_df


@pytest.fixture(scope="module")
def real(spark, odd_dir):
    return tables.reviews(spark, odd_dir), tables.products(spark, odd_dir)


@pytest.mark.parametrize("job", ["product_ratings", "category_sales_features", "also_viewed_features",
                                 "impute_products", "product_feature_table"])
def test_one_row_per_product(real, job):
    reviews, products = real
    fn = getattr(features, job)
    out = fn(reviews, products) if job in ("product_ratings", "product_feature_table") else fn(products)
    assert out.count() == out.select("asin").distinct().count() == products.count()


def test_imputation_keeps_present_values(real):
    _, products = real
    imputed = features.impute_products(products).join(products.select("asin", "price", "title"), "asin")
    changed = imputed.where(
        (F.col("price").isNotNull() & ((F.col("meanImputedPrice") != F.col("price"))
                                       | (F.col("medianImputedPrice") != F.col("price"))))
        | (F.col("title").isNotNull() & (F.col("unknownImputedTitle") != F.col("title")))
    )
    assert changed.count() == 0


def rows(df):
    """Rows sorted, with doubles rounded: summation order may move the last digits."""
    def norm(v):
        return float(f"{v:.10g}") if isinstance(v, float) and not math.isnan(v) else v

    return sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())


def test_results_survive_repartitioning(real):
    reviews, products = real
    shuffled_reviews, shuffled_products = reviews.repartition(7), distinct_products(products.repartition(3))
    for build in (
        lambda r, p: features.product_ratings(r, p),
        lambda r, p: quality.orphan_reviews(r, p),
        lambda r, p: reviewers.reviewer_profiles(r),
        lambda r, p: graph.dangling_related(p),
        lambda r, p: features.category_sales_report(p),
    ):
        assert rows(build(reviews, products)) == rows(build(shuffled_reviews, shuffled_products))


ratings = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0]))
review_rows = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", None]), st.sampled_from(["A", "B", "Q", None]), ratings),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(review_rows)
def test_product_ratings_match_python(spark, generated):
    reviews = reviews_df(spark, [(u, a, None, None, None, o, None, None, None) for u, a, o in generated])
    products = distinct_products(products_df(spark, [
        (k, None, None, None, None, None, None, None) for k in ("A", "B", "C", "A")
    ]))
    got = {r["asin"]: (r["meanRating"], r["countRating"]) for r in features.product_ratings(reviews, products).collect()}
    expected = {}
    for key in ("A", "B", "C"):
        named = [o for _, a, o in generated if a == key]
        present = [o for o in named if o is not None and not math.isnan(o)]
        if not named:
            expected[key] = (None, None)
        else:
            expected[key] = (sum(present) / len(present) if present else None, len(present))
    assert got.keys() == expected.keys()
    for key, (mean, count) in expected.items():
        assert got[key][1] == count
        assert (got[key][0] is None and mean is None) or got[key][0] == pytest.approx(mean)
