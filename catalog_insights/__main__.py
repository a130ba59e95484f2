"""Command-line runner for the batch jobs.

    python -m catalog_insights list
    python -m catalog_insights run JOB --tables DIR --out PATH [--format parquet|json|csv]
    python -m catalog_insights run word_synonyms --tables DIR --out PATH --words WORD ...
    python -m catalog_insights quality-report --tables DIR --out PATH
    python -m catalog_insights reviewer-summary --tables DIR --out PATH
    python -m catalog_insights feature-reports --tables DIR --out DIR
    python -m catalog_insights model-results --tables DIR --out DIR
    python -m catalog_insights ingest-reviews --csv DIR --out TABLE --quarantine DIR
    python -m catalog_insights ingest-products --csv DIR --out TABLE --quarantine DIR

``run`` evaluates any job that needs only a session and a tables folder, and writes its rows.  When
launched with spark-submit the cluster's session settings apply; otherwise a
local session with the recommended settings is started.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from catalog_insights.plans import encoding, jobs, models, products, quality, reviews, text
from catalog_insights.session import recommended_conf

JOB_MODULES = (reviews, products, quality, text, encoding, models)


def available_jobs() -> dict:
    """Every public function of the job modules that needs nothing but (spark, tables_dir) and returns rows."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            returns, parameters = fn.__annotations__.get("return"), inspect.signature(fn).parameters
            needed = [n for n, p in parameters.items() if p.default is p.empty]
            if needed == ["spark", "tables_dir"] and returns in ("DataFrame", DataFrame) and "fitted" not in parameters:
                found[name] = fn
    return dict(sorted(found.items()))


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("catalog_insights")
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="catalog_insights")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its rows")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    run.add_argument("--words", nargs="+", help="query words of word_synonyms")
    run.add_argument("--overwrite", action="store_true", help="replace an existing output")
    for command in ("quality-report", "reviewer-summary", "feature-reports", "model-results"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    for command in ("ingest-reviews", "ingest-products"):
        p = sub.add_parser(command)
        p.add_argument("--csv", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    spark = _session(args.master)
    if args.command == "run":
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        job = registry[args.job]
        if args.words and "words" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --words")
        df = job(spark, args.tables, **({"words": tuple(args.words)} if args.words else {}))
        mode = "overwrite" if args.overwrite else "errorifexists"
        df.write.mode(mode).format(args.format).option("header", "true").save(args.out)
    elif args.command == "quality-report":
        result = jobs.quality_report_job(spark, args.tables, args.out)
        print(json.dumps({"output": result.output, "elapsed_seconds": round(result.elapsed_seconds, 3)}))
    elif args.command == "reviewer-summary":
        result = jobs.reviewer_summary_job(spark, args.tables, args.out)
        print(json.dumps({"output": result.output, "elapsed_seconds": round(result.elapsed_seconds, 3)}))
    elif args.command == "ingest-reviews":
        rows = jobs.ingest_reviews_csv(spark, args.csv, args.out, args.quarantine).count()
        print(json.dumps({"output": args.out, "rows": rows}))
    elif args.command == "ingest-products":
        rows = jobs.ingest_products_csv(spark, args.csv, args.out, args.quarantine).count()
        print(json.dumps({"output": args.out, "rows": rows}))
    elif args.command == "feature-reports":
        print(json.dumps(jobs.save_feature_reports(spark, args.tables, args.out)))
    elif args.command == "model-results":
        print(json.dumps(jobs.save_model_results(spark, args.tables, args.out)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
