"""Ingest of review and product CSV exports.

The exports are headed UTF-8 CSV files whose fields may contain commas,
doubled quotes and line breaks.  Columns are matched by each file's own header, so
files of one folder may order them differently.  Files with quoted line breaks are read whole, one task per file,
so large exports should be written as many files.

Empty fields and the usual missing-value words become NULL.  Rows whose
numbers or nested fields are present but unreadable are not dropped: they go
to a quarantine DataFrame, as raw text, next to the typed rows.
"""

from __future__ import annotations

import functools
import urllib.parse
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalog_insights.sources.tables import PRODUCT_COLUMNS, REVIEW_COLUMNS

# Field text read as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

REVIEW_DOUBLE_COLUMNS = ("overall", "unixReviewTime")

# Nested product fields, stored in the exports as Python literal text such as
# [['Books', 'Fiction']], {'Books': 10} and {'also_viewed': ['B0AB12CD34']}.
NESTED_PRODUCT_TYPES = {
    "categories": "array<array<string>>",
    "salesRank": "map<string,int>",
    "related": "map<string,array<string>>",
}

# A plain decimal number; Spark's cast would also read "5d" or "Infinity".
NUMBER_PATTERN = r"^[ ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ ]*\z"

# Holds a record's text when it has more or fewer fields than the header.
CORRUPT = "_corrupt_record"


@dataclass
class Ingested:
    """Typed rows and the records that could not be read (as CSV text in ``record``)."""

    rows: DataFrame
    quarantine: DataFrame


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files below ``path``, those with equal first lines together.

    A pass over the lines, without parsing them, finds each file's first one.
    """
    lines = spark.read.text(path).select("_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file_path").agg(F.min_by("value", F.struct("file_block_start", "place")).alias("header"))
    groups: dict[str, list[str]] = {}
    # A path for each file, which the driver lists anyway.
    for row in first.orderBy("file_path").toLocalIterator():
        groups.setdefault(row["header"], []).append(urllib.parse.unquote(row["file_path"]))
    return list(groups.values())


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields as strings, columns named by each file's header, and ``CORRUPT``.

    A column that only some files have is NULL in the others.
    """
    options = {
        "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "enforceSchema": "false",
        "mode": "PERMISSIVE", "columnPruning": "false", "columnNameOfCorruptRecord": CORRUPT,
    }
    groups = files_by_header(spark, path)
    parts = []
    for files in groups if len(groups) > 1 else [path]:
        header = spark.read.options(**options).csv(files).schema
        parts.append(spark.read.options(**options).schema(header.add(CORRUPT, "string")).csv(files))
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def null_tokens(col: str | Column, tokens=MISSING_TOKENS) -> Column:
    """The text, or NULL when it equals one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _require(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; found {df.columns}")


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_PATTERN)


def _record(columns: list[str]) -> Column:
    """The record as CSV text: as it was read if its fields did not fit the header."""
    return F.coalesce(F.col(CORRUPT), _as_text(columns))


def _as_text(columns: list[str]) -> Column:
    return F.to_csv(F.struct(*[F.col(c) for c in columns]), {"quote": '"', "escape": '"'})


def _counted(records: DataFrame, readable: Column, unreadable: Observation | None) -> DataFrame:
    """``records``, whose unreadable ones are counted as ``records`` of ``unreadable`` in the pass that computes them."""
    return records if unreadable is None else records.observe(unreadable, F.count_if(~readable).alias("records"))


def ingest_reviews(spark: SparkSession, path: str, tokens=MISSING_TOKENS, unreadable: Observation | None = None) -> Ingested:
    """Typed review rows (nine columns, two doubles) and unreadable records.

    Computing the rows also counts the unreadable records, if ``unreadable`` is given.
    """
    raw = read_csv_text(spark, path)
    _require(raw, REVIEW_COLUMNS)
    cleaned = raw.select(*[null_tokens(c, tokens).alias(c) for c in REVIEW_COLUMNS], CORRUPT)
    readable = F.col(CORRUPT).isNull()
    for c in REVIEW_DOUBLE_COLUMNS:
        readable = readable & (F.col(c).isNull() | is_number(F.col(c)))
    typed = _counted(cleaned, readable, unreadable).where(readable).select(
        *[F.col(c).cast("double").alias(c) if c in REVIEW_DOUBLE_COLUMNS else F.col(c) for c in REVIEW_COLUMNS]
    )
    bad = cleaned.where(~readable).select(_record(REVIEW_COLUMNS).alias("record"))
    return Ingested(typed, bad)


def parse_python_literal(col: str | Column, ddl_type: str) -> Column:
    """Parse Python literal text (lists, dicts, quoted strings, None) into a Spark value.

    Python's own parser reads the text, so every escape and quote means what it
    meant when it was written.  Text that is not a literal, or is followed by
    anything else, gives NULL; callers compare with the input to detect it.
    """

    def as_json(texts: pd.Series) -> pd.Series:
        import ast
        import json

        def convert(text):
            try:
                return None if text is None else json.dumps(ast.literal_eval(text))
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                return None

        return texts.map(convert)

    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(F.pandas_udf(as_json, "string")(c), ddl_type)


def ingest_products(spark: SparkSession, path: str, tokens=MISSING_TOKENS, unreadable: Observation | None = None) -> Ingested:
    """Typed product rows with parsed nested fields, and unreadable records.

    ``price`` is a double whatever the data holds; other plain columns stay text.
    Computing the rows also counts the unreadable records, if ``unreadable`` is given.
    """
    raw = read_csv_text(spark, path)
    _require(raw, PRODUCT_COLUMNS)
    cleaned = raw.select(*[null_tokens(c, tokens).alias(c) for c in PRODUCT_COLUMNS], CORRUPT)
    parsed = cleaned.select(
        *PRODUCT_COLUMNS,
        CORRUPT,
        *[parse_python_literal(c, t).alias(f"_{c}") for c, t in NESTED_PRODUCT_TYPES.items()],
    )
    readable = F.col(CORRUPT).isNull() & (F.col("price").isNull() | is_number(F.col("price")))
    for c in NESTED_PRODUCT_TYPES:
        readable = readable & (F.col(c).isNull() | F.col(f"_{c}").isNotNull())
    nested = [F.col(f"_{c}").alias(c) if c in NESTED_PRODUCT_TYPES else F.col(c) for c in PRODUCT_COLUMNS]
    typed = _counted(parsed, readable, unreadable).where(readable).select(*nested).withColumn("price", F.col("price").cast("double"))
    bad = parsed.where(~readable).select(_record(PRODUCT_COLUMNS).alias("record"))
    return Ingested(typed, bad)
