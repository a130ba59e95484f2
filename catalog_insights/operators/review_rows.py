"""Which review rows count: the latest version of each review, rows without repeats, the most helpful ones.

Deliveries overlap and reviews are edited, so one review may stand in several
rows.  All choices follow a total order of the values, so results depend neither
on the order of the rows nor on their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.functions import reviews as R
from catalog_insights.sources.tables import REVIEW_COLUMNS

# Columns that decide between reviews of the same time, first one first.
VERSION_ORDER = ("overall", "helpful", "reviewText", "summary", "reviewerName", "reviewTime")
TOP_REVIEWS = 10


def _ordered_number(name: str) -> Column:
    """A double in the order NULL, NaN, numbers."""
    value = F.col(name)
    kind = F.when(value.isNull(), 0).when(F.isnan(value), 1).otherwise(2)
    return F.struct(kind.alias("kind"), F.nanvl(value, F.lit(None).cast("double")).alias("value"))


def _original(ordered: Column) -> Column:
    return F.when(ordered["kind"] == 1, F.lit(float("nan"))).otherwise(ordered["value"])


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each reviewer's latest review of each product, all nine columns unchanged.

    Rows without reviewer or product key are left out.  The latest row has the greatest
    ``unixReviewTime`` (NaN is older than any number, NULL older still), then the
    greatest values in ``VERSION_ORDER``.  Tasks keep one row per pair before the shuffle.
    """
    numbers = ("unixReviewTime", "overall")
    version = F.struct(*(_ordered_number(c).alias(c) if c in numbers else F.col(c) for c in ("unixReviewTime", *VERSION_ORDER)))
    keyed = reviews.where("reviewerID is not null and asin is not null")
    latest = keyed.groupBy("reviewerID", "asin").agg(F.max(version).alias("last"))
    value = lambda c: _original(F.col(f"last.{c}")) if c in numbers else F.col(f"last.{c}")
    return latest.select(*(F.col(c) if c in ("reviewerID", "asin") else value(c).alias(c) for c in REVIEW_COLUMNS))


def distinct_reviews(reviews: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of the review rows, where rows that repeat in all nine columns count once.

    The other columns travel as one digest (SHA-256), so texts are not shuffled.  Also
    returns that digest, as ``rest``, which tells rows apart that are equal in ``keep``.
    """
    others = F.struct(*(c for c in REVIEW_COLUMNS if c not in keep))
    # NULL fields are left out of the JSON text, so they differ from empty ones.
    return reviews.select(*keep, F.sha2(F.to_json(others).cast("binary"), 256).alias("rest")).distinct()


def most_helpful_reviews(reviews: DataFrame, products: DataFrame, top: int = TOP_REVIEWS) -> DataFrame:
    """Each catalogue product's ``top`` reviews by helpful votes, ``rank`` from 1.

    Reviews without a readable vote pair or without helpful votes are left out, and
    repeated rows count once.  Ties go to fewer total votes, then to the smaller reviewer,
    rating, summary and text, NULL first.  Tasks cut every product to its best rows before
    the shuffle, so a product with very many reviews costs no more than others.
    """
    shown = ("reviewerID", "overall", "helpful_votes", "total_votes", "summary", "reviewText")
    voted = reviews.where(F.col("asin").isNotNull() & (R.helpful_votes("helpful") > 0)).distinct()
    parsed = voted.select(
        "asin", "reviewerID", R.present_rating("overall").alias("overall"), R.helpful_votes("helpful").alias("helpful_votes"),
        R.total_votes("helpful").alias("total_votes"), "summary", "reviewText",
    )
    order = [F.desc("helpful_votes"), F.asc("total_votes"), *(F.asc_nulls_first(c) for c in ("reviewerID", "overall", "summary", "reviewText"))]
    ranked = parsed.withColumn("rank", F.row_number().over(Window.partitionBy("asin").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(products.select("asin"), "asin", "left_semi").select("asin", "rank", *shown)


def copied_reviews(reviews: DataFrame) -> DataFrame:
    """Texts that at least two reviewers posted as their own, a sign of bought or automated reviews.

    Texts are compared in lower case with single blanks; those of unknown reviewers and empty ones are left out.
    ``reviewers``, ``products`` and ``reviews`` are distinct numbers, ``mean_rating`` is over present ratings.
    Tasks add up equal texts before the shuffle, so a text that was posted very often costs no more.
    """
    text = F.trim(F.regexp_replace(F.lower("reviewText"), "[ \\t\\n\\r]+", " "))
    rows = reviews.where("reviewerID is not null").distinct().select("reviewerID", "asin", R.present_rating("overall").alias("rating"), text.alias("text"))
    rows = rows.where("text != ''")
    return (
        rows.groupBy("text")
        .agg(F.count_distinct("reviewerID").alias("reviewers"), F.count_distinct("asin").alias("products"), F.count("*").alias("reviews"), F.avg("rating").alias("mean_rating"))
        .where("reviewers > 1")
    )
