"""Readers for the four catalogue tables stored as Parquet.

``tables_dir`` is a folder holding ``reviews.parquet``, ``products.parquet``,
``rating_train.parquet`` and ``rating_test.parquet``.  Readers select only the
columns a job asks for, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
    "overall", "summary", "unixReviewTime", "reviewTime",
]
PRODUCT_COLUMNS = [
    "asin", "title", "price", "categories", "salesRank", "related", "brand", "description",
]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a DataFrame, all columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def reviews(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Review rows as delivered, repeats included."""
    df = read_table(spark, tables_dir, "reviews")
    return df.select(*(columns or REVIEW_COLUMNS))


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def distinct_products(df: DataFrame) -> DataFrame:
    """One row per product key.

    Rows that share ``asin`` are copies, so removing exact repeats keeps one
    row per key.  Without map columns the rows are hash-partitioned on
    ``asin`` and de-duplicated with a hash aggregate in place; map columns
    cannot be compared, so then one row per key is kept with a sort-based
    aggregate.  Either way the result stays hash-partitioned on ``asin`` for
    later joins on that key.
    """
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return df.dropDuplicates(["asin"])
    return df.repartition("asin").distinct()


def products(
    spark: SparkSession,
    tables_dir: str,
    columns: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Catalogue rows; exact repeats collapsed to one row per product by default."""
    cols = columns or PRODUCT_COLUMNS
    if "asin" not in cols:
        cols = ["asin", *cols]
    df = read_table(spark, tables_dir, "products").select(*cols)
    return distinct_products(df) if dedupe else df


def rating_examples(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Labelled rating examples: ``example_id``, ``features`` (array<double>), ``overall``."""
    return read_table(spark, tables_dir, name).select("example_id", "features", "overall")
