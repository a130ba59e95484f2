"""JSON result documents keep NULL fields and the documented shape."""

import glob
import json
import os

from catalog_insights.plans import jobs
from catalog_insights.sources import sinks


def read_document(path):
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = [line for line in fh.read().splitlines() if line]
    assert len(lines) == 1
    return json.loads(lines[0])


def test_quality_report_document(spark, sf001_dir, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    result = jobs.quality_report_job(spark, sf001_dir, out)
    doc = read_document(out)
    assert set(doc) == {"q1", "q2", "q3", "q4", "q5", "q6"}
    assert set(doc["q1"]) == {"products", "reviews"}
    assert set(doc["q3"]) == {"mean", "std", "50%", "min", "max"}
    assert doc["q5"] in (0, 1) and doc["q6"] in (0, 1)
    assert result.elapsed_seconds > 0
    row = result.result.first()
    assert doc["q2"] == row["q2"] and doc["q4"] == row["q4"]


def test_summary_document_keeps_nulls(spark, scratch_dir):
    summary = spark.createDataFrame(
        [("avg_ratings", 0, None, None, None, None, None, None, None)],
        "measure string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )
    out = os.path.join(scratch_dir, "summary")
    sinks.write_json_document(sinks.summary_document(summary), "doc", out)
    doc = read_document(out)
    assert doc == {"avg_ratings": {"count": 0, "mean": None, "std": None, "min": None, "25%": None, "50%": None,
                                   "75%": None, "max": None}}


def test_saved_records(spark, sf001_dir, scratch_dir):
    saved = jobs.save_feature_reports(spark, sf001_dir, scratch_dir)
    assert set(saved) == {"product_ratings_report", "category_sales_report", "also_viewed_report",
                          "impute_products_report"}
    rec = read_document(saved["product_ratings_report"])
    assert rec["count_total"] > 0 and "numNulls_meanRating" in rec
    path = jobs.write_feature_table(spark, sf001_dir, os.path.join(scratch_dir, "features"))
    assert spark.read.parquet(path).count() == rec["count_total"]


def test_model_and_embedding_records(spark, sf001_dir, scratch_dir):
    saved = jobs.save_model_results(spark, sf001_dir, scratch_dir)
    assert set(read_document(saved["rating_model"])) == {"test_rmse"}
    sweep = read_document(saved["rating_model_tuning"])
    assert set(sweep) == {"valid_rmse_depth_5", "valid_rmse_depth_7", "valid_rmse_depth_9", "valid_rmse_depth_12",
                          "best_depth", "test_rmse"}
    record = read_document(jobs.save_title_embedding_results(spark, sf001_dir, scratch_dir))
    assert set(record) == {"count_total", "size_vocabulary", "word_0_synonyms", "word_1_synonyms", "word_2_synonyms"}
    assert record["size_vocabulary"] >= 0 and record["count_total"] > 0
