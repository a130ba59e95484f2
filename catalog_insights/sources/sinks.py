"""Writers for job results: JSON documents, named result records and tables.

A result document is a single row turned into one JSON object; it is written
as a single text file from one task, which is right only because the row is a
bounded summary, never row-level data.

Writers refuse to touch an existing output unless called with
``mode="overwrite"``: data already at a caller's path is never removed by
default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTIC_NAMES = {
    "count": "count", "mean": "mean", "std": "std", "min": "min",
    "q25": "25%", "q50": "50%", "q75": "75%", "max": "max",
}


DEFAULT_MODE = "errorifexists"


def write_json_document(doc: DataFrame, value: Column, path: str, mode: str = DEFAULT_MODE) -> None:
    """Write ``value`` of the single row of ``doc`` as one JSON object, NULL fields kept."""
    (
        doc.select(F.to_json(value, {"ignoreNullFields": "false"}).alias("value"))
        .coalesce(1)
        .write.mode(mode)
        .text(path)
    )


def summary_document(summary: DataFrame) -> DataFrame:
    """{measure: {statistic: value}} from a describe table (one row per measure)."""
    stats = F.struct(*[F.col(c).alias(name) for c, name in STATISTIC_NAMES.items()])
    # One entry per measure: a bounded collect.
    return summary.agg(F.map_from_entries(F.collect_list(F.struct("measure", stats))).alias("doc"))


def quality_document(report: DataFrame) -> DataFrame:
    """The report row nested as {q1: {products, reviews}, q2, ..., q6}."""
    return report.select(
        F.struct(
            F.struct(F.col("q1_products").alias("products"), F.col("q1_reviews").alias("reviews")).alias("q1"),
            "q2", "q3", "q4", "q5", "q6",
        ).alias("doc")
    )


def save_record(record: DataFrame, root: str, name: str, mode: str = DEFAULT_MODE) -> str:
    """Save a result record as JSON under ``root/name``; returns the path."""
    path = f"{root.rstrip('/')}/{name}"
    record.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = DEFAULT_MODE) -> str:
    """Write ``df`` as a Parquet table at ``path`` (optionally partitioned); returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text(lines: DataFrame, path: str, mode: str = DEFAULT_MODE) -> str:
    """Write a single string column as plain text lines."""
    lines.write.mode(mode).text(path)
    return path
