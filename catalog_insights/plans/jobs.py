"""End-to-end jobs as a data team schedules them: read inputs, compute, write results.

Each job takes explicit input and output locations.  Results small enough to
be records (reports, model metrics) are persisted once, written, and returned,
so writing and returning do not compute them twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_insights.operators import features, models, quality, rating_examples, review_rows, reviewers
from catalog_insights.session import fresh_folder
from catalog_insights.sources import csv, sinks, tables


@dataclass
class JobResult:
    result: DataFrame
    output: str
    elapsed_seconds: float


def _computed(df: DataFrame) -> DataFrame:
    """A report of a few rows, computed once; nothing stays cached behind it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _save_elapsed(spark: SparkSession, start: float, output: str) -> float:
    """The seconds since ``start``, also saved as the record ``elapsed`` beside ``output``."""
    elapsed = time.monotonic() - start
    folder, _, name = output.rstrip("/").rpartition("/")
    sinks.save_record(spark.createDataFrame([(elapsed,)], "elapsed_seconds double"), folder or ".", f"{name}_elapsed")
    return elapsed


def reviewer_summary_from_csv(spark: SparkSession, reviews_csv: str, output_json: str) -> JobResult:
    """Read review exports with declared types, profile reviewers, write the JSON summary."""
    start = time.monotonic()
    ingested = csv.ingest_reviews(spark, reviews_csv)
    summary = _computed(reviewers.reviewer_summary(ingested.rows))
    sinks.write_json_document(sinks.summary_document(summary), "doc", output_json)
    return JobResult(summary, output_json, time.monotonic() - start)


def quality_report_from_csv(
    spark: SparkSession, reviews_csv: str, products_csv: str, output_json: str
) -> JobResult:
    """Read both exports , compute the six-part report, write JSON.

    The exports are parsed once, into tables in the session's shared folder.  The
    elapsed seconds cover reading, computing and writing.
    """
    start = time.monotonic()
    staged = fresh_folder(spark, "quality-report")
    ingest_reviews_csv(spark, reviews_csv, f"{staged}/reviews.parquet", f"{staged}/bad_reviews")
    ingest_products_csv(spark, products_csv, f"{staged}/products.parquet", f"{staged}/bad_products")
    review_rows, product_rows = tables.reviews(spark, staged), tables.products(spark, staged)
    report = _computed(quality.quality_report(review_rows, product_rows))
    sinks.write_json_document(sinks.quality_document(report), "doc", output_json)
    return JobResult(report, output_json, _save_elapsed(spark, start, output_json))


def quality_report_job(spark: SparkSession, tables_dir: str, output_json: str) -> JobResult:
    """The six-part report over Parquet tables, written as one JSON document."""
    start = time.monotonic()
    report = _computed(
        quality.quality_report(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))
    )
    sinks.write_json_document(sinks.quality_document(report), "doc", output_json)
    return JobResult(report, output_json, _save_elapsed(spark, start, output_json))


def reviewer_summary_job(spark: SparkSession, tables_dir: str, output_json: str) -> JobResult:
    start = time.monotonic()
    summary = _computed(reviewers.reviewer_summary(tables.reviews(spark, tables_dir)))
    sinks.write_json_document(sinks.summary_document(summary), "doc", output_json)
    return JobResult(summary, output_json, time.monotonic() - start)


REPORTS = {
    "product_ratings_report": lambda r, p: features.product_ratings_report(r, p),
    "category_sales_report": lambda r, p: features.category_sales_report(p),
    "also_viewed_report": lambda r, p: features.also_viewed_report(p),
    "impute_products_report": lambda r, p: features.impute_products_report(p),
}


def save_feature_reports(spark: SparkSession, tables_dir: str, results_root: str) -> dict[str, str]:
    """Compute the four feature-job result records and save each under its job name."""
    reviews = tables.reviews(spark, tables_dir, ["asin", "overall"])
    products = tables.products(spark, tables_dir)
    return {
        name: sinks.save_record(build(reviews, products), results_root, name)
        for name, build in REPORTS.items()
    }


def write_feature_table(spark: SparkSession, tables_dir: str, output: str) -> str:
    """Write the per-product feature table as Parquet."""
    table = features.product_feature_table(
        tables.reviews(spark, tables_dir, ["asin", "overall"]), tables.products(spark, tables_dir)
    )
    return sinks.write_table(table, output)


def save_model_results(spark: SparkSession, tables_dir: str, results_root: str) -> dict[str, str]:
    """Fit the depth-5 tree and the depth sweep; save both result records."""
    train = tables.rating_examples(spark, tables_dir, "rating_train")
    test = tables.rating_examples(spark, tables_dir, "rating_test")
    single = models.rating_model(train, test).select("test_rmse")
    sweep = models.tuning_record(spark, models.rating_model_tuning(train, test))
    return {
        "rating_model": sinks.save_record(single, results_root, "rating_model"),
        "rating_model_tuning": sinks.save_record(sweep, results_root, "rating_model_tuning"),
    }


def _write_ingested(ingested: csv.Ingested, unreadable: Observation, table_out: str, quarantine_out: str) -> None:
    """Writes the rows, then the quarantine; the exports are parsed again only if it has any record."""
    sinks.write_table(ingested.rows, table_out)
    bad = ingested.quarantine
    sinks.write_text(bad if unreadable.get["records"] else bad.limit(0), quarantine_out)


def ingest_reviews_csv(spark: SparkSession, reviews_csv: str, table_out: str, quarantine_out: str) -> DataFrame:
    """Load review exports into a Parquet table; unreadable records go to a text quarantine folder."""
    unreadable = Observation()
    ingested = csv.ingest_reviews(spark, reviews_csv, unreadable=unreadable)
    _write_ingested(ingested, unreadable, table_out, quarantine_out)
    return spark.read.parquet(table_out)


def ingest_products_csv(spark: SparkSession, products_csv: str, table_out: str, quarantine_out: str) -> DataFrame:
    """Load product exports (nested fields as literal text) into a Parquet table, quarantining the rest."""
    unreadable = Observation()
    ingested = csv.ingest_products(spark, products_csv, unreadable=unreadable)
    _write_ingested(ingested, unreadable, table_out, quarantine_out)
    return spark.read.parquet(table_out)


def save_title_embedding_results(spark: SparkSession, tables_dir: str, results_root: str) -> str:
    """Fit title word vectors and save the record: products, vocabulary size, synonym lists."""
    from catalog_insights.plans import text

    return sinks.save_record(text.title_embeddings_record(spark, tables_dir), results_root, "title_embeddings")


def _saved(spark: SparkSession, record: DataFrame, name: str, results_root: str | None) -> DataFrame:
    """Saves a result record under its job's name, by default in a new shared folder, and reads it back."""
    path = sinks.save_record(record, results_root or fresh_folder(spark, "results"), name)
    return spark.read.schema(record.schema).json(path)


def _feature_report(spark: SparkSession, tables_dir: str, name: str, results_root: str | None) -> DataFrame:
    reviews, products = tables.reviews(spark, tables_dir, ["asin", "overall"]), tables.products(spark, tables_dir)
    return _saved(spark, REPORTS[name](reviews, products), name, results_root)


def product_ratings_report(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """The summary record of product ratings, saved as JSON."""
    return _feature_report(spark, tables_dir, "product_ratings_report", results_root)


def category_sales_report(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """The summary record of categories and sales ranks, saved as JSON."""
    return _feature_report(spark, tables_dir, "category_sales_report", results_root)


def also_viewed_report(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """The summary record of also-viewed neighbours, saved as JSON."""
    return _feature_report(spark, tables_dir, "also_viewed_report", results_root)


def impute_products_report(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """The summary record of imputed prices and titles, saved as JSON."""
    return _feature_report(spark, tables_dir, "impute_products_report", results_root)


def product_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The per-product feature table, written as Parquet."""
    return spark.read.parquet(write_feature_table(spark, tables_dir, output or fresh_folder(spark, "product-features")))


def saved_reviewer_summary(spark: SparkSession, tables_dir: str, output_json: str | None = None) -> DataFrame:
    """The reviewer summary, written as one JSON document."""
    return reviewer_summary_job(spark, tables_dir, output_json or fresh_folder(spark, "reviewer-summary")).result


def saved_quality_report(spark: SparkSession, tables_dir: str, output_json: str | None = None) -> DataFrame:
    """The quality report, written as one JSON document, with its elapsed seconds beside it."""
    return quality_report_job(spark, tables_dir, output_json or fresh_folder(spark, "quality-report")).result


def saved_rating_model(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """Fits and tests the rating tree; its test error is saved as a result record."""
    result = _computed(models.rating_model(*(tables.rating_examples(spark, tables_dir, t) for t in ("rating_train", "rating_test"))))
    _saved(spark, result.select("test_rmse"), "rating_model", results_root)
    return result


def saved_rating_model_tuning(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """Compares tree depths; the best tree's errors are saved as a result record."""
    sweep = models.rating_model_tuning(*(tables.rating_examples(spark, tables_dir, t) for t in ("rating_train", "rating_test")))
    return _saved(spark, models.tuning_record(spark, sweep), "rating_model_tuning", results_root)


def saved_title_embeddings(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """Title vectors of all products; vocabulary size and synonyms are saved as a result record."""
    from catalog_insights.plans import text

    fitted = text.fit_vectors(spark, tables_dir)
    _saved(spark, text.title_embeddings_record(spark, tables_dir, fitted), "title_embeddings", results_root)
    processed, vectors = fitted
    return vectors.transform(processed)


def saved_latest_reviews(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The latest review of each reviewer and product, written as a Parquet table."""
    from catalog_insights.plans import reviews

    return spark.read.parquet(sinks.write_table(reviews.latest_reviews(spark, tables_dir), output or fresh_folder(spark, "latest-reviews")))


def rating_model_from_reviews(spark: SparkSession, tables_dir: str, output: str | None = None, depth: int = 5) -> DataFrame:
    """The whole rating-model job from the raw tables: examples, a tree, and a prediction for every example.

    Writes the labelled examples as a table ``examples`` and the test error as the result record
    ``rating_model_from_reviews``, both below ``output`` (by default a new shared folder).
    Without training examples, predictions and error are NULL.
    """
    output = output or fresh_folder(spark, "rating-model")
    built = rating_examples.rating_examples(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir, ["asin", "title", "price", "salesRank"]))
    examples = spark.read.parquet(sinks.write_table(built, f"{output}/examples"))
    train = examples.where("side = 'train'")
    if train.isEmpty():
        scored = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = models.predict(models.fit_tree(train, depth), examples).withColumn("features", vector_to_array("features"))
    error = models.rmse(scored.where("side = 'test'")).select(F.col("rmse").alias("test_rmse"))
    sinks.save_record(error, output, "rating_model_from_reviews")
    return scored.select("reviewerID", "asin", "features", "overall", "side", "prediction")


def review_table_from_exports(spark: SparkSession, exports: str, table_out: str, quarantine_out: str) -> DataFrame:
    """From a folder of overlapping review exports to the table of latest reviews; unreadable records are set aside as text."""
    ingested = csv.ingest_reviews(spark, exports)
    sinks.write_table(review_rows.latest_reviews(ingested.rows), table_out)
    sinks.write_text(ingested.quarantine, quarantine_out)
    return spark.read.parquet(table_out)


def similar_titles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For every product the ten others with the most similar titles, written as a Parquet table for look-up."""
    from catalog_insights.operators.similar_titles import similar_titles as search
    from catalog_insights.plans import text

    found = search(text.title_embeddings(spark, tables_dir))
    return spark.read.parquet(sinks.write_table(found, output or fresh_folder(spark, "similar-titles")))


def saved_category_encoding(spark: SparkSession, tables_dir: str, results_root: str | None = None) -> DataFrame:
    """Encodes the categories of all products; the mean vectors are saved as a result record."""
    from catalog_insights.plans import encoding

    return _saved(spark, encoding.category_encoding(spark, tables_dir), "category_encoding", results_root)
