"""Category encoding: frequency index, one-hot vectors and a principal-component projection.

The category vocabulary (distinct top-level categories) is small and grows
with the catalogue's taxonomy, not with its size; it is the only thing that
reaches the driver (as index labels, and as the k x k covariance inside
``pyspark.ml.feature.PCA``).  Product rows stay distributed throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA, OneHotEncoder, PCAModel, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.operators.text import processed_products

PCA_COMPONENTS = 15


def category_index(products: DataFrame) -> DataFrame:
    """(category, products, categoryIndex): 0 for the most frequent; ties in binary order."""
    counts = (
        processed_products(products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    # One row per category: the window spans the category vocabulary only.
    w = Window.orderBy(F.desc("products"), F.asc("category"))
    return counts.select(
        "category", "products", (F.row_number().over(w) - 1).cast("double").alias("categoryIndex")
    )


@dataclass
class CategoryEncoding:
    labels: list[str]
    encoded: DataFrame  # asin, category, categoryIndex, categoryOneHot, categoryPCA (vectors)
    pca: PCAModel


def encode_categories(products: DataFrame, k: int = PCA_COMPONENTS) -> CategoryEncoding:
    """Index, one-hot encode (no category dropped) and project onto ``k`` components."""
    index = category_index(products)
    labels = [r["category"] for r in index.orderBy("categoryIndex").select("category").collect()]
    if len(labels) < k:
        raise ValueError(
            f"a {k}-component projection needs at least {k} categories; found {len(labels)}"
        )
    processed = processed_products(products).select("asin", "category")
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="category", outputCol="categoryIndex", handleInvalid="error"
    )
    indexed = indexer.transform(processed)
    one_hot = OneHotEncoder(
        inputCols=["categoryIndex"], outputCols=["categoryOneHot"], dropLast=False
    ).fit(indexed).transform(indexed)
    pca = PCA(k=k, inputCol="categoryOneHot", outputCol="categoryPCA").fit(one_hot)
    return CategoryEncoding(labels, pca.transform(one_hot), pca)


def vector_mean(df: DataFrame, col: str) -> DataFrame:
    """(position, mean) of a vector column, averaged element-wise in one aggregate."""
    mean = df.agg(Summarizer.mean(F.col(col)).alias("_m"))
    return mean.select(F.posexplode(vector_to_array("_m")).alias("position", "mean")).select(
        F.col("position").cast("int"), "mean"
    )


def category_one_hot_mean(products: DataFrame) -> DataFrame:
    """(position, category, mean): share of processed products in each category."""
    index = category_index(products)
    total = index.agg(F.sum("products")).scalar()
    return index.select(F.col("categoryIndex").cast("int").alias("position"), "category", (F.col("products") / total).alias("mean"))


def category_pca(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """(asin, category, categoryIndex, categoryPCA): one-hot category vectors projected onto ``k`` components."""
    enc = encode_categories(products, k)
    return enc.encoded.select(
        "asin", "category", "categoryIndex", vector_to_array("categoryPCA").alias("categoryPCA")
    )


def category_encoding_record(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """One row: count_total and the mean one-hot and projected vectors as arrays."""
    enc = encode_categories(products, k)
    return enc.encoded.agg(
        F.count(F.lit(1)).alias("count_total"),
        Summarizer.mean(F.col("categoryOneHot")).alias("_oh"),
        Summarizer.mean(F.col("categoryPCA")).alias("_pca"),
    ).select(
        "count_total",
        vector_to_array("_oh").alias("meanVector_categoryOneHot"),
        vector_to_array("_pca").alias("meanVector_categoryPCA"),
    )
