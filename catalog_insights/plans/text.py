"""Title text jobs: tokens, vocabulary, word vectors, synonyms and similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_insights.functions.custom import apply_scalar, word_count
from catalog_insights.operators import text as ops
from catalog_insights.operators.quality import review_key_counts
from catalog_insights.operators.stats import side_by_side
from catalog_insights.sources import tables

TITLE_COLUMNS = ["asin", "title", "categories"]


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.processed_products(tables.products(spark, tables_dir, TITLE_COLUMNS))


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.title_tokens(tables.products(spark, tables_dir, ["asin", "title"]))


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.title_vocabulary(_processed(spark, tables_dir))


def fit_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ops.TitleVectors]:
    processed = _processed(spark, tables_dir)
    return processed, ops.fit_title_vectors(processed)


def title_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    processed, vectors = fit_vectors(spark, tables_dir)
    return vectors.transform(processed)


def title_embeddings_record(spark: SparkSession, tables_dir: str, fitted: tuple | None = None) -> DataFrame:
    """Result record: processed products, vocabulary size and the three synonym lists; ``fitted`` is a former ``fit_vectors``."""
    processed, vectors = fitted or fit_vectors(spark, tables_dir)
    synonyms = ops.word_synonyms(vectors, spark)
    lists = synonyms.groupBy("query_word").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "similarity"))).alias("_s")
    )
    entries = lists.select(
        F.struct(
            "query_word",
            F.transform("_s", lambda s: F.struct(s["word"].alias("word"), s["similarity"].alias("similarity"))).alias("synonyms"),
        ).alias("e")
    )
    # At most three query words with ten synonyms each: a bounded collect_list.
    syn_map = entries.agg(F.map_from_entries(F.collect_list(F.col("e"))).alias("_m"))
    counts = processed.agg(F.count(F.lit(1)).alias("count_total"))
    words = list(ops.QUERY_WORDS)
    return side_by_side([counts, syn_map]).select(
        "count_total",
        F.lit(vectors.vocabulary_size).cast("bigint").alias("size_vocabulary"),
        *[F.coalesce(F.col("_m")[w], F.array().cast("array<struct<word:string,similarity:double>>")).alias(f"word_{i}_synonyms")
          for i, w in enumerate(words)],
    )


def word_synonyms(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ops.QUERY_WORDS) -> DataFrame:
    """The ten nearest words of each of ``words``."""
    _, vectors = fit_vectors(spark, tables_dir)
    return ops.word_synonyms(vectors, spark, words)


def most_reviewed_catalog_product(spark: SparkSession, tables_dir: str) -> str | None:
    """Key of the catalogue product with most review rows, ties to the smaller key."""
    counts = review_key_counts(tables.reviews(spark, tables_dir, ["asin"]))
    known = counts.join(tables.products(spark, tables_dir, ["asin"]), "asin", "left_semi")
    top = known.orderBy(F.desc("review_rows"), F.asc("asin")).limit(1).collect()
    return top[0]["asin"] if top else None


def similar_products_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    embeddings = title_embeddings(spark, tables_dir)
    return ops.similar_products(embeddings, most_reviewed_catalog_product(spark, tables_dir))


def custom_scalar_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of every review text through a caller-supplied Python function."""
    reviews = tables.reviews(spark, tables_dir, ["reviewerID", "asin", "reviewText"])
    return apply_scalar(reviews, "reviewText", word_count, "int", output="reviewText_words").select(
        "reviewerID", "asin", "reviewText_words"
    )
