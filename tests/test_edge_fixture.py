"""The six-product edge fixture, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from catalog_insights.operators import features, graph, quality, reviewers
from catalog_insights.sources.tables import distinct_products
from fixtures import EDGE_PRODUCTS, products_df, reviews_df

approx = pytest.approx


@pytest.fixture(scope="module")
def edge(spark):
    return reviews_df(spark), distinct_products(products_df(spark))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_reviewer_profiles(edge):
    reviews, _ = edge
    rows = {r["reviewerID"]: r for r in reviewers.reviewer_profiles(reviews).collect()}
    assert set(rows) == {"u1", "u2", "u3"}
    assert (rows["u1"]["number_products_rated"], rows["u1"]["avg_ratings"]) == (3, 4.0)
    assert (rows["u2"]["number_products_rated"], rows["u2"]["avg_ratings"]) == (2, 2.0)
    assert min(r["reviewing_since"] for r in rows.values()) == 2009
    assert sum(r["helpful_votes"] for r in rows.values()) == 13
    assert sum(r["total_votes"] for r in rows.values()) == 20


def test_missing_values(edge):
    reviews, products = edge
    pct = {(r["table_name"], r["column_name"]): r["percent_missing"]
           for r in quality.missing_value_report(reviews, products, scale=None).collect()}
    assert pct[("products", "price")] == approx(100 * 2 / 6)
    assert pct[("reviews", "overall")] == approx(100 / 7)
    assert pct[("products", "asin")] == 0.0


def test_correlation_and_price_summary(edge):
    reviews, products = edge
    corr = one(quality.price_rating_correlation(reviews, products, scale=None))
    assert corr["pairs"] == 5
    assert corr["correlation"] == approx(-0.7698, abs=1e-4)
    summary = one(quality.price_summary(products, scale=None))
    assert summary == approx({"count": 4, "mean": 20.0, "std": 21.6025, "median": 15.0, "min": 0.0, "max": 50.0},
                             abs=1e-4)


def test_integrity_flags(edge, spark):
    reviews, products = edge
    assert [r["asin"] for r in quality.orphan_reviews(reviews, products).collect()] == ["Z"]
    dangling = sorted((r["asin"], r["relation"], r["target"], r["occurrences"])
                      for r in graph.dangling_related(products).collect())
    assert dangling == [("A", "also_viewed", "Z", 1), ("D", "also_viewed", "Z", 1)]
    # Without any mention of Z both checks come back clean.
    clean_products = distinct_products(products_df(spark, [
        (a, t, p, c, s, None if r is None else {k: [x for x in v if x != "Z"] for k, v in r.items()}, b, d)
        for a, t, p, c, s, r, b, d in EDGE_PRODUCTS
    ]))
    clean_reviews = reviews.where("asin <> 'Z'")
    report = one(quality.quality_report(clean_reviews, clean_products))
    assert (report["q5"], report["q6"]) == (0, 0)
    report = one(quality.quality_report(reviews, products))
    assert (report["q5"], report["q6"]) == (1, 1)
    assert report["q4"] == {"": 3, "Books": 1, "Patio, Lawn & Garden": 1, "Children's Music": 1}
    assert report["q3"]["50%"] == 15.0


def test_product_ratings(edge):
    reviews, products = edge
    rows = {r["asin"]: (r["meanRating"], r["countRating"]) for r in features.product_ratings(reviews, products).collect()}
    assert rows == {"A": (4.0, 2), "B": (3.0, 2), "C": (None, 0), "D": (None, None), "E": (1.0, 1), "F": (None, None)}
    report = one(features.product_ratings_report(reviews, products))
    assert report == approx({
        "count_total": 6, "mean_meanRating": 2.6667, "variance_meanRating": 2.3333, "numNulls_meanRating": 3,
        "mean_countRating": 1.25, "variance_countRating": 0.9167, "numNulls_countRating": 2,
    }, abs=1e-4)


def test_category_sales(edge):
    _, products = edge
    report = one(features.category_sales_report(products))
    assert report == approx({
        "count_total": 6, "mean_bestSalesRank": 15.0, "variance_bestSalesRank": 116.6667,
        "numNulls_category": 3, "countDistinct_category": 3,
        "numNulls_bestSalesCategory": 3, "countDistinct_bestSalesCategory": 2,
    }, abs=1e-4)
    rows = {r["asin"]: (r["category"], r["bestSalesCategory"], r["bestSalesRank"])
            for r in features.category_sales_features(products).collect()}
    assert rows["B"] == ("Patio, Lawn & Garden", "Toys", 5)
    assert rows["C"] == ("Children's Music", None, None)
    assert rows["D"] == (None, None, None)
    assert rows["E"] == (None, "Toys", 15)


def test_also_viewed(edge):
    _, products = edge
    rows = {r["asin"]: (r["meanPriceAlsoViewed"], r["countAlsoViewed"])
            for r in features.also_viewed_features(products).collect()}
    assert rows["A"] == (approx(40 / 3), 5)
    assert rows["B"] == (10.0, 1)
    assert rows["C"] == (None, 0)
    assert rows["D"] == (None, 1)
    assert rows["E"] == (None, None)
    report = one(features.also_viewed_report(products))
    assert report == approx({
        "count_total": 6, "mean_meanPriceAlsoViewed": 11.6667, "variance_meanPriceAlsoViewed": 5.5556,
        "numNulls_meanPriceAlsoViewed": 4, "mean_countAlsoViewed": 1.75, "variance_countAlsoViewed": 4.9167,
        "numNulls_countAlsoViewed": 2,
    }, abs=1e-4)


def test_imputation(edge):
    _, products = edge
    fills = one(features.price_fill_values(products))
    assert (fills["priced_products"], fills["mean_price"], fills["lower_median_price"]) == (4, 20.0, 10.0)
    report = one(features.impute_products_report(products))
    assert report == approx({
        "count_total": 6, "mean_meanImputedPrice": 20.0, "variance_meanImputedPrice": 280.0,
        "numNulls_meanImputedPrice": 0, "mean_medianImputedPrice": 16.6667,
        "variance_medianImputedPrice": 306.6667, "numNulls_medianImputedPrice": 0,
        "numUnknowns_unknownImputedTitle": 2,
    }, abs=1e-4)
    titles = {r["asin"]: r["unknownImputedTitle"] for r in features.impute_products(products).collect()}
    assert titles["B"] == "unknown" and titles["C"] == "" and titles["A"] == "Red  Mug"


def test_all_null_prices_stay_null(spark):
    rows = [(a, t, None, c, s, r, b, d) for a, t, _, c, s, r, b, d in EDGE_PRODUCTS]
    products = distinct_products(products_df(spark, rows))
    fills = one(features.price_fill_values(products))
    assert fills == {"priced_products": 0, "mean_price": None, "lower_median_price": None}
    assert {r["meanImputedPrice"] for r in features.impute_products(products).collect()} == {None}
    assert features.price_quantiles(products).count() == 0


def test_orphans_match_plain_anti_join(edge):
    reviews, products = edge
    found = sorted(map(repr, quality.orphan_reviews(reviews, products).collect()))
    plain = reviews.join(products.select("asin"), "asin", "left_anti").select(*reviews.columns)
    assert found == sorted(map(repr, plain.select(*quality.REVIEW_COLUMNS).collect())) and len(found) == 1


def test_repeats_same_with_and_without_prefilter(spark, odd_dir):
    from catalog_insights.sources import tables

    reviews = tables.reviews(spark, odd_dir)
    for build in (reviewers.duplicate_review_rows, reviewers.reviewer_product_repeats):
        filtered = sorted(map(repr, build(reviews).collect()))
        if build is reviewers.duplicate_review_rows:
            every = reviews.groupBy(*reviews.columns).agg(F.count("*").alias("copies")).where("copies > 1")
        else:
            keyed = reviews.where("reviewerID is not null and asin is not null")
            every = keyed.groupBy("reviewerID", "asin").agg(
                F.count("*").alias("reviews"), F.size(F.collect_set(F.struct("*"))).cast("long").alias("distinct_rows")
            ).where("reviews > 1")
        full = sorted(map(repr, every.collect()))
        assert filtered == full and filtered
