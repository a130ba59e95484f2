"""Product feature jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``reviews.parquet`` and
``products.parquet`` and returns the job's DataFrame, unevaluated.  The
catalogue is always de-duplicated to one row per product key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.operators import baskets, graph
from catalog_insights.operators import features as ops
from catalog_insights.sources import tables

RATING_REVIEW_COLUMNS = ["asin", "overall"]


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.reviews(spark, tables_dir, RATING_REVIEW_COLUMNS)


def product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_ratings(_reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin"]))


def product_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_ratings_report(_reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin"]))


def product_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_rating_distribution(
        _reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin"])
    )


def category_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_rating_summary(
        _reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin", "price", "categories"])
    )


def product_top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_top_category(tables.products(spark, tables_dir, ["asin", "categories"]))


def category_sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_sales_features(tables.products(spark, tables_dir, ["asin", "categories", "salesRank"]))


def category_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_sales_report(tables.products(spark, tables_dir, ["asin", "categories", "salesRank"]))


def sales_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_category_summary(tables.products(spark, tables_dir, ["asin", "salesRank"]))


def also_viewed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.also_viewed_features(tables.products(spark, tables_dir, ["asin", "price", "related"]))


def also_viewed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.also_viewed_report(tables.products(spark, tables_dir, ["asin", "price", "related"]))


def also_bought_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.also_bought_features(tables.products(spark, tables_dir, ["asin", "price", "related"]))


def impute_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.impute_products(tables.products(spark, tables_dir, ["asin", "price", "title"]))


def impute_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.impute_products_report(tables.products(spark, tables_dir, ["asin", "price", "title"]))


def price_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_fill_values(tables.products(spark, tables_dir, ["asin", "price"]))


def price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_quantiles(tables.products(spark, tables_dir, ["asin", "price"]))


def price_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_quantiles_approx(tables.products(spark, tables_dir, ["asin", "price"]))


def product_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["asin", "title", "price", "categories", "salesRank", "related"]
    return ops.product_feature_table(_reviews(spark, tables_dir), tables.products(spark, tables_dir, cols))


def related_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.related_edges(tables.products(spark, tables_dir, ["asin", "related"]))


def product_related_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.product_related_ids(tables.products(spark, tables_dir, ["asin", "related"]))


def related_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.related_in_degree(tables.products(spark, tables_dir, ["asin", "related"]))


def related_neighbor_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.related_neighbor_prices(tables.products(spark, tables_dir, ["asin", "price", "related"]))


def product_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_rating_trend(
        tables.reviews(spark, tables_dir, ["asin", "overall", "reviewTime"]),
        tables.products(spark, tables_dir, ["asin"]),
    )


def reviewer_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_rating_bias(
        tables.reviews(spark, tables_dir, ["reviewerID", "asin", "overall"]),
        tables.products(spark, tables_dir, ["asin"]),
    )


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.brand_summary(
        _reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin", "price", "brand"])
    )


def category_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_monthly_volume(
        tables.reviews(spark, tables_dir, ["asin", "overall", "unixReviewTime"]),
        tables.products(spark, tables_dir, ["asin", "categories"]),
    )


def related_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.related_rating_gap(
        tables.reviews(spark, tables_dir, ["asin", "overall"]), tables.products(spark, tables_dir, ["asin", "related"])
    )


def product_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each product is in the graph of related products."""
    return graph.product_importance(tables.products(spark, tables_dir, ["asin", "related"]))


def also_bought_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are bought together, as rules with support, confidence and lift."""
    return baskets.also_bought_rules(tables.products(spark, tables_dir, ["asin", "related"]))
