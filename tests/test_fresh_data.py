"""Jobs see new deliveries, and odd values that once gave wrong results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from catalog_insights.functions import reviews as R
from catalog_insights.operators import encoding, features, quality
from catalog_insights.sources.csv import is_number, parse_python_literal


def test_new_prices_are_seen_in_the_same_session(spark, scratch_dir):
    path = f"{scratch_dir}/products.parquet"
    for factor in (1, 100):
        # pandas stands for another program that replaces the delivery.
        pd.DataFrame({"asin": list("abcde"), "price": [i * float(factor) for i in range(1, 6)]}).to_parquet(path)
        table = spark.read.parquet(path)
        fills = features.price_fill_values(table).first()
        assert (fills["mean_price"], fills["lower_median_price"]) == (3.0 * factor, 3.0 * factor)


def test_votes_and_times_out_of_form_are_null(spark):
    row = spark.createDataFrame([("[2, 3]\n", 1e15)], "v string, t double").select(
        R.helpful_votes("v").alias("h"), R.review_date("t").alias("d"), R.review_ts("t").alias("s")).first()
    assert tuple(row) == (None, None, None)


def test_python_literals_keep_their_text(spark):
    # Made-up nested product text.
    values = [["Shoes, None, Hats", "caf\xc3\xa9", "it's", 'say "x"', "\U000e0001", "a\\x41"], [], [None]]
    texts = [repr([v]) for v in values] + ["[['Books']] garbage", "[['x'"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = {r["i"]: r["v"] for r in rows.select("i", parse_python_literal("t", "array<array<string>>").alias("v")).collect()}
    assert [read[i] for i in range(5)] == [[v] for v in values] + [None, None]


@pytest.mark.parametrize(("text", "expected"), [("5", True), ("1.2E9", True), ("5d", False), ("$12", False), ("Infinity", False)])
def test_numbers_are_plain_decimals(spark, text, expected):
    assert spark.range(1).select(is_number(F.lit(text)).alias("n")).first()["n"] is expected


def test_correlation_keeps_small_differences_of_large_prices(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    price, rating = 100_000 + np.round(rng.random(200), 2), rng.integers(1, 6, 200).astype(float)
    products = spark.createDataFrame([(f"B{i}", float(p), [["Books"]]) for i, p in enumerate(price)], "asin string, price double, categories array<array<string>>")
    reviews = spark.createDataFrame([(f"B{i}", float(r)) for i, r in enumerate(rating)], "asin string, overall double")
    found = quality.price_rating_correlation_by_category(reviews, products).first()["correlation"]
    assert abs(found - np.corrcoef(price, rating)[0, 1]) < 1e-9


def test_one_hot_mean_of_few_categories(spark):
    products = spark.createDataFrame([("a", "t", [["X"]]), ("b", "t", [["X"]]), ("c", "t", [["Y"]])], "asin string, title string, categories array<array<string>>")
    assert {r["category"]: r["position"] for r in encoding.category_one_hot_mean(products).collect()} == {"X": 0, "Y": 1}
