"""Labelled examples for rating models, built from reviews and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.functions import reviews as R
from catalog_insights.operators.joins import DEFAULT_HOT_SHARE, hot_key_salts, join_unique_side
from catalog_insights.operators.review_rows import distinct_reviews

SPLIT_SEED = 20240607
TEST_SHARE = 0.25


def _number(value: Column) -> Column:
    """The value as a double; 0 for NULL and NaN."""
    return F.coalesce(F.nanvl(value.cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def product_features(products: DataFrame) -> DataFrame:
    """``asin`` and what a rating model knows of a product: price, words of the title, log of the best sales rank."""
    words = F.size(F.filter(F.split("title", " ", -1), lambda w: w != ""))
    rank = P.best_sales_entry("salesRank")["rank"]
    return products.select(
        "asin", _number(F.col("price")).alias("price"), F.when(F.col("title").isNull(), 0).otherwise(words).cast("double").alias("title_words"),
        F.when(rank > 0, F.log(rank.cast("double"))).otherwise(0.0).alias("log_rank"),
    )


def rating_examples(reviews: DataFrame, products: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """``reviewerID, asin, features, overall, side`` for every rated review of a catalogue product.

    ``features`` are price, helpful and total votes, review year, title words and log sales
    rank, 0 where unknown.  Repeated rows count once.  ``side`` is 'test' for about
    ``test_share`` of the reviews, by a hash of the whole row and the seed, else 'train'.
    """
    rated = reviews.where(R.is_present("overall") & F.col("asin").isNotNull())
    rows = distinct_reviews(rated, ["reviewerID", "asin", "overall", "helpful", "reviewTime"])
    place = F.pmod(F.xxhash64("reviewerID", "asin", "overall", "helpful", "reviewTime", "rest", F.lit(seed)), F.lit(1_000_000))
    parsed = rows.select(
        "reviewerID", "asin", "overall", F.when(place < int(test_share * 1_000_000), "test").otherwise("train").alias("side"), place.alias("place"),
        *(_number(v).alias(n) for n, v in (("helpful", R.helpful_votes("helpful")), ("total", R.total_votes("helpful")), ("year", R.review_year("reviewTime")))),
    )
    hot = hot_key_salts(rated, "asin", DEFAULT_HOT_SHARE)
    joined = join_unique_side(parsed, product_features(products), "asin", "inner", hot, spread=[F.col("place")])
    features = F.array("price", "helpful", "total", "year", "title_words", "log_rank")
    return joined.select("reviewerID", "asin", features.alias("features"), "overall", "side")
