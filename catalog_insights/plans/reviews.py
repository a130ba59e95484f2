"""Review jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``reviews.parquet`` and
returns the job's DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.operators import baskets, review_rows
from catalog_insights.operators import reviewers as ops
from catalog_insights.sources import tables


def review_fields_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_review_fields(tables.reviews(spark, tables_dir))


def review_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["helpful", "reviewTime", "overall", "unixReviewTime"]
    return ops.review_parse_failures(tables.reviews(spark, tables_dir, cols))


def reviewer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_profiles(tables.reviews(spark, tables_dir))


def reviewer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_summary(tables.reviews(spark, tables_dir), quantiles="exact")


def reviewer_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_summary(tables.reviews(spark, tables_dir), quantiles="approx")


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_reviewers(tables.reviews(spark, tables_dir))


def reviewer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["reviewerID", "asin", "unixReviewTime"]
    return ops.reviewer_activity_span(tables.reviews(spark, tables_dir, cols))


def yearly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_review_volume(tables.reviews(spark, tables_dir))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.helpfulness_by_rating(tables.reviews(spark, tables_dir))


def duplicate_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_review_rows(tables.reviews(spark, tables_dir))


def reviewer_product_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_product_repeats(tables.reviews(spark, tables_dir))


def product_reviewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_reviewer_counts(tables.reviews(spark, tables_dir, ["asin", "reviewerID"]))


def product_reviewer_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_reviewer_counts_approx(tables.reviews(spark, tables_dir, ["asin", "reviewerID"]))


def distinct_reviewers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_reviewers_approx(tables.reviews(spark, tables_dir, ["asin", "reviewerID"]))


def text_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_length_by_rating(tables.reviews(spark, tables_dir, ["overall", "reviewText"]))


def reviewer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reviewer_cohorts(tables.reviews(spark, tables_dir, ["reviewerID", "reviewTime", "overall"]))


def latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table that analyses start from: the latest review of each reviewer and product."""
    return review_rows.latest_reviews(tables.reviews(spark, tables_dir))


def most_helpful_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reviews of each product that most readers found helpful."""
    return review_rows.most_helpful_reviews(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin"]))


def also_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for products without related lists: what their reviewers also reviewed."""
    return baskets.also_reviewed_products(
        tables.reviews(spark, tables_dir, ["reviewerID", "asin"]), tables.products(spark, tables_dir, ["asin"])
    )


def copied_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts that several reviewers posted as their own."""
    return review_rows.copied_reviews(tables.reviews(spark, tables_dir))
