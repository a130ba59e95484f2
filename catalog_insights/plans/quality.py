"""Data-quality jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.operators import graph
from catalog_insights.operators import quality as ops
from catalog_insights.sources import tables


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_value_report(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def price_rating_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_rating_correlation(
        tables.reviews(spark, tables_dir, ["asin", "overall"]),
        tables.products(spark, tables_dir, ["asin", "price"]),
    )


def price_rating_correlation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_rating_correlation_by_category(
        tables.reviews(spark, tables_dir, ["asin", "overall"]),
        tables.products(spark, tables_dir, ["asin", "price", "categories"]),
    )


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.price_summary(tables.products(spark, tables_dir, ["asin", "price"]))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_counts(tables.products(spark, tables_dir, ["asin", "categories"]))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orphan_reviews(
        tables.reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin"])
    )


def dangling_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.dangling_related(tables.products(spark, tables_dir, ["asin", "related"]))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quality_report(
        tables.reviews(spark, tables_dir), tables.products(spark, tables_dir)
    )


def products_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.products_without_reviews(
        tables.reviews(spark, tables_dir, ["asin"]),
        tables.products(spark, tables_dir, ["asin", "title", "price"]),
    )


def unknown_product_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unknown_product_mentions(
        tables.reviews(spark, tables_dir, ["asin"]),
        tables.products(spark, tables_dir, ["asin", "related"]),
    )


def duplicate_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_product_rows(tables.products(spark, tables_dir, ["asin"], dedupe=False))


def most_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_reviewed_products(
        tables.reviews(spark, tables_dir, ["asin"]), tables.products(spark, tables_dir, ["asin"])
    )
