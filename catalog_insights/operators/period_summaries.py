"""Review statistics per month, year and overall that grow with every delivery.

Each delivery leaves one small row per review day: counts, sums and two sketches,
one of distinct reviewers (HyperLogLog) and one of text lengths (KLL).  All of
them can be merged, so a report reads these rows and never an old review.  Reviews that
arrive late count in their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_insights.functions import reviews as R

# Standard error of distinct counts about 0.8%; rank error of medians about 0.7%.
REVIEWER_SKETCH_BITS = 14
LENGTH_SKETCH_SIZE = 400


def daily_summary(reviews: DataFrame) -> DataFrame:
    """A mergeable row for each review day; rows without a readable time are left out."""
    rating = R.present_rating("overall")
    return (
        reviews.withColumn("day", R.review_date("unixReviewTime")).where("day is not null").groupBy("day")
        .agg(
            F.count("*").alias("reviews"), F.count(rating).alias("ratings"), F.sum(rating).alias("rating_sum"), F.sum(rating * rating).alias("rating_squares"),
            F.hll_sketch_agg("reviewerID", REVIEWER_SKETCH_BITS).alias("reviewers"), F.count("reviewText").alias("texts"),
            F.kll_sketch_agg_bigint(F.length("reviewText").cast("bigint"), LENGTH_SKETCH_SIZE).alias("lengths"),
        )
    )


def add_delivery(reviews: DataFrame, summaries: str, delivery: str) -> None:
    """Summarises the reviews of one delivery into the folder ``summaries``; fails if that has the delivery already."""
    daily_summary(reviews).write.parquet(f"{summaries}/delivery={delivery}")


def period_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    """A row per month ('2004-07') and year ('2004') with reviews, and one for 'all', from the stored days.

    ``mean_rating`` and ``std_rating`` (sample deviation, NULL for fewer than two) are exact;
    ``reviewers_approx`` and ``median_length_approx`` come from the sketches.
    """
    days = spark.read.option("basePath", summaries).parquet(f"{summaries}/delivery=*")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    merged = days.withColumn("period", F.explode(periods)).groupBy("period").agg(
        *(F.sum(c).alias(c) for c in ("reviews", "ratings", "rating_sum", "rating_squares", "texts")),
        F.hll_union_agg("reviewers").alias("reviewers"), F.kll_merge_agg_bigint(F.when(F.col("texts") > 0, F.col("lengths"))).alias("lengths"),
    )
    spread = (F.col("rating_squares") - F.col("rating_sum") ** 2 / F.col("ratings")) / (F.col("ratings") - 1)
    deviation = F.sqrt(F.greatest(spread, F.lit(0.0)))
    return merged.select(
        "period", "reviews", F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
        F.when(F.col("ratings") > 1, F.when(deviation < 1e-6, 0.0).otherwise(deviation)).alias("std_rating"),
        F.hll_sketch_estimate("reviewers").alias("reviewers_approx"),
        F.when(F.col("texts") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5))).cast("int").alias("median_length_approx"),
    )
