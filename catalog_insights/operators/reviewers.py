"""Review-side jobs: field parsing, reviewer profiles and review-volume reports.

All groupings here are single aggregates with partial (map-side) aggregation,
so a reviewer or product that owns a large share of the reviews contributes one
partial row per map task to the shuffle, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.functions import reviews as R
from catalog_insights.operators.stats import describe_measures, exact_quantiles
from catalog_insights.sources.tables import REVIEW_COLUMNS

PROFILE_MEASURES = [
    "number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes",
]


def parse_review_fields(reviews: DataFrame) -> DataFrame:
    """One row per review: IDs unchanged, rating without NaN, votes, year and time."""
    return reviews.select(
        "reviewerID",
        "asin",
        R.present_rating("overall").alias("overall"),
        R.helpful_votes("helpful").alias("helpful_votes"),
        R.total_votes("helpful").alias("total_votes"),
        R.review_year("reviewTime").alias("review_year"),
        R.review_ts("unixReviewTime").alias("review_ts"),
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Per non-NULL reviewer: reviews with a product, mean rating, first year, vote sums."""
    parsed = parse_review_fields(reviews.where(F.col("reviewerID").isNotNull()))
    return parsed.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("review_year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def reviewer_summary(reviews: DataFrame, quantiles: str = "exact", scale: int | None = 2) -> DataFrame:
    """Describe the five profile measures: one row per measure with eight statistics."""
    return describe_measures(reviewer_profiles(reviews), PROFILE_MEASURES, quantiles=quantiles, scale=scale)


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most reviews (ties to the smaller ID), ranked from 1."""
    top = (
        reviewer_profiles(reviews)
        .select("reviewerID", "number_products_rated", "avg_ratings")
        .orderBy(F.desc("number_products_rated"), F.asc("reviewerID"))
        .limit(k)
    )
    # ``top`` has at most k rows, so numbering them in one partition is bounded.
    w = Window.orderBy(F.desc("number_products_rated"), F.asc("reviewerID"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "reviewerID", "number_products_rated", "avg_ratings",
    )


def reviewer_activity_span(reviews: DataFrame) -> DataFrame:
    """Per reviewer: first and last review day, active years, distinct products."""
    days = reviews.where(F.col("reviewerID").isNotNull()).select(
        "reviewerID", "asin", R.review_date("unixReviewTime").alias("day")
    )
    return days.groupBy("reviewerID").agg(
        F.min("day").alias("first_review_date"),
        F.max("day").alias("last_review_date"),
        F.count_distinct(F.year("day")).cast("int").alias("active_years"),
        F.count_distinct("asin").alias("distinct_products"),
    )


def yearly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per review year (NULL for unreadable dates): volume, ratings, votes, reviewers."""
    parsed = parse_review_fields(reviews)
    return parsed.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated_reviews"),
        F.avg("overall").alias("mean_rating"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
        F.count_distinct("reviewerID").alias("reviewers"),
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per present rating (NULL for none): reviews, vote sums and helpful share."""
    parsed = parse_review_fields(reviews)
    agg = parsed.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )
    return agg.withColumn(
        "helpful_share",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def review_parse_failures(reviews: DataFrame) -> DataFrame:
    """Per field: present values and present values that cannot be read."""
    h, t = F.col("helpful"), F.col("reviewTime")
    o, u = F.col("overall"), F.col("unixReviewTime")
    counts = reviews.agg(
        F.count(h).alias("helpful_present"),
        F.count_if(h.isNotNull() & ~h.rlike(R.VOTE_PAIR_PATTERN)).alias("helpful_failed"),
        F.count(t).alias("reviewTime_present"),
        F.count_if(t.isNotNull() & ~R.year_readable(t)).alias("reviewTime_failed"),
        F.count(o).alias("overall_present"),
        F.count_if(F.isnan(o)).alias("overall_failed"),
        F.count(u).alias("unixReviewTime_present"),
        F.count_if(u.isNotNull() & R.review_date(u).isNull()).alias("unixReviewTime_failed"),
    )
    fields = ["helpful", "reviewTime", "overall", "unixReviewTime"]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"{f}_present").cast("bigint").alias("present"),
                        F.col(f"{f}_failed").cast("bigint").alias("failed"),
                    )
                    for f in fields
                ]
            )
        )
    )


def _candidate_rows(df: DataFrame, fingerprint: Column) -> DataFrame:
    """Rows whose fingerprint occurs more than once.

    Counting fingerprints shuffles one bigint per row (combined map-side), and
    whole rows are grouped only where one repeats.  A fingerprint collision only
    lets an extra row through to the exact grouping that follows.
    """
    keyed = df.withColumn("_fp", fingerprint)
    repeated = keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_fp")
    return keyed.join(repeated, "_fp", "left_semi").drop("_fp")


def repeated_rows(df: DataFrame, columns: list[str] | None = None, count_name: str = "copies") -> DataFrame:
    """Rows that occur more than once, with their number of copies.

    Grouping compares every column exactly, treating NULL as equal to NULL and
    NaN as equal to NaN.  Copies of one row are combined map-side, so even a row
    repeated across a third of the table costs one partial row per task.
    """
    cols = columns or df.columns
    rows = df.select(*cols)
    return (
        _candidate_rows(rows, F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Review rows delivered more than once (all nine columns equal), with their number of copies."""
    return repeated_rows(reviews.select(*REVIEW_COLUMNS))


def reviewer_product_repeats(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin) pairs with several review rows: rows and distinct rows.

    Pairs are counted first by a fingerprint of (reviewerID, asin); only the
    rows of repeated pairs are then grouped on all nine columns to count distinct rows.
    """
    keyed = reviews.select(*REVIEW_COLUMNS).where(
        F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
    )
    candidates = _candidate_rows(keyed, F.xxhash64("reviewerID", "asin"))
    distinct_rows = candidates.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("reviewerID", "asin")
        .agg(
            F.sum("_copies").alias("reviews"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("reviews") > 1)
    )


def product_reviewer_counts(reviews: DataFrame) -> DataFrame:
    """Per reviewed product key: rows, distinct reviewers, reviewers with repeats.

    Counting (asin, reviewer) pairs first spreads a hot product's reviewers over
    many tasks; the second aggregate then has one row per pair.
    """
    pairs = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin", "reviewerID")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("asin").agg(
        F.sum("_n").alias("review_rows"),
        F.count("reviewerID").alias("reviewers"),
        F.count_if(F.col("reviewerID").isNotNull() & (F.col("_n") > 1)).alias("repeat_reviewers"),
    )


def product_reviewer_counts_approx(reviews: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per reviewed product key: estimated distinct reviewers from an HLL sketch.

    The sketch keeps small groups as exact coupon lists, so the many products
    with few reviewers cost little memory and are counted almost exactly,
    while a product with millions of reviewers costs at most 2^lg_k registers.
    """
    return (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reviewerID", lg_k)).alias("reviewers_approx"))
    )


def distinct_reviewers_approx(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers and distinct reviewed product keys, one row.

    Each task builds one mergeable sketch per column, so the work is a single
    pass with no shuffle of keys; relative error is about 1.04 / 2^(lg_k / 2).
    """
    return reviews.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewerID", lg_k)).alias("reviewers_approx"),
        F.hll_sketch_estimate(F.hll_sketch_agg("asin", lg_k)).alias("products_approx"),
    )


# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def review_words(text: str) -> Column:
    """Number of words in a review text; NULL text gives NULL."""
    return F.regexp_count(F.col(text), F.lit(WORD_PATTERN))


def text_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per present rating (NULL for none): rows, texts, and mean and quartiles of words per text.

    Quartiles interpolate linearly between ranks and are exact; they are
    computed per rating without gathering any rating's texts in one task.
    """
    sized = reviews.select(
        R.present_rating("overall").alias("overall"), review_words("reviewText").cast("double").alias("words")
    )
    counts = sized.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("words").alias("texts"),
        F.avg("words").alias("mean_words"),
    )
    quartiles = exact_quantiles(
        # NULL is a group of its own: the text form keeps it apart from every number.
        sized.withColumn("_g", F.coalesce(F.col("overall").cast("string"), F.lit("none"))),
        "words", [0.25, 0.5, 0.75], ["q25_words", "q50_words", "q75_words"], ["_g"], "linear",
    )
    keyed = counts.withColumn("_g", F.coalesce(F.col("overall").cast("string"), F.lit("none")))
    return keyed.join(quartiles, "_g", "left").select(
        "overall", "reviews", "texts", "mean_words", "q25_words", "q50_words", "q75_words"
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Per year of reviewers' first review and year of writing: reviewers of the cohort, reviews and mean rating.

    Reviews are reduced to one row per reviewer and year first, so a busy reviewer
    costs a row for each year.
    """
    yearly = (
        reviews.select("reviewerID", R.review_year("reviewTime").alias("review_year"), R.present_rating("overall").alias("r"))
        .where("reviewerID is not null and review_year is not null")
        .groupBy("reviewerID", "review_year")
        .agg(F.count("*").alias("n"), F.count("r").alias("rated"), F.sum("r").alias("total"))
    )
    first = F.min("review_year").over(Window.partitionBy("reviewerID"))
    cohorts = yearly.withColumn("first_year", first).groupBy("first_year", "review_year").agg(
        F.count("*").alias("active"), F.sum("n").alias("reviews"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating")
    )
    # Everyone writes in their first year, so that year's writers are the whole cohort.
    size = F.max(F.when(F.col("first_year") == F.col("review_year"), F.col("active"))).over(Window.partitionBy("first_year"))
    return cohorts.select("first_year", "review_year", size.alias("reviewers"), "reviews", "mean_rating")
