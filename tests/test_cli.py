"""The command-line runner lists every job and writes a job's rows."""

import os

from catalog_insights.__main__ import available_jobs, main


def test_jobs_listed():
    jobs = available_jobs()
    assert {"product_ratings", "quality_report", "reviewer_summary", "rating_model"} <= set(jobs)
    assert "fit_vectors" not in jobs and "most_reviewed_catalog_product" not in jobs


def test_run_writes_rows_and_refuses_to_overwrite(spark, sf001_dir, scratch_dir):
    out = os.path.join(scratch_dir, "ratings")
    assert main(["run", "product_ratings", "--tables", sf001_dir, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == spark.read.parquet(os.path.join(sf001_dir, "products.parquet")).select(
        "asin").distinct().count()
    try:
        main(["run", "product_ratings", "--tables", sf001_dir, "--out", out])
        raised = False
    except Exception:
        raised = True
    assert raised
    assert main(["run", "product_ratings", "--tables", sf001_dir, "--out", out, "--overwrite"]) == 0


def test_report_commands(spark, sf001_dir, scratch_dir):
    assert main(["reviewer-summary", "--tables", sf001_dir, "--out", os.path.join(scratch_dir, "summary")]) == 0
    lines = spark.read.text(os.path.join(scratch_dir, "summary")).collect()
    assert len(lines) == 1 and '"avg_ratings"' in lines[0][0]


def test_synonyms_of_given_words(spark, sf001_dir, scratch_dir):
    out = os.path.join(scratch_dir, "synonyms")
    assert main(["run", "word_synonyms", "--tables", sf001_dir, "--out", out, "--words", "with", "nosuchword"]) == 0
    assert {r["query_word"] for r in spark.read.parquet(out).collect()} <= {"with"}


def test_quality_report_saves_its_elapsed_seconds(spark, sf001_dir, scratch_dir):
    assert main(["quality-report", "--tables", sf001_dir, "--out", f"{scratch_dir}/report"]) == 0
    assert spark.read.json(f"{scratch_dir}/report_elapsed").first()["elapsed_seconds"] > 0
