"""Category encoding jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.operators import encoding as ops
from catalog_insights.sources import tables

CATEGORY_COLUMNS = ["asin", "title", "categories"]


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.products(spark, tables_dir, CATEGORY_COLUMNS)


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_index(_products(spark, tables_dir))


def category_one_hot_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_one_hot_mean(_products(spark, tables_dir))


def category_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_pca(_products(spark, tables_dir))


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.category_encoding_record(_products(spark, tables_dir))
