"""Data-quality checks over reviews and the catalogue, and the six-part report.

* missing values per column of both tables,
* price/rating correlation with one observation per review,
* a price summary and counts per cleaned top-level category,
* reviews naming no product, and related-list entries naming no product.

Reviews meet the catalogue only after being reduced per product key (rating
co-moments, key counts), so a product that owns a large share of the reviews
costs one row per task in any shuffle.  Where review rows themselves must be
returned (orphans), the unknown keys are found from those per-key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.operators import graph
from catalog_insights.operators.features import review_rating_totals
from catalog_insights.operators.joins import DEFAULT_HOT_SHARE
from catalog_insights.operators.stats import (
    exact_quantiles,
    missing_percent,
    pearson_from_moments,
    report_round,
    side_by_side,
)
from catalog_insights.sources.tables import PRODUCT_COLUMNS, REVIEW_COLUMNS


def missing_value_report(reviews: DataFrame, products: DataFrame, scale: int | None = 2) -> DataFrame:
    """(table_name, column_name, percent_missing) for all review and product columns."""
    return missing_percent(reviews.select(*REVIEW_COLUMNS), "reviews", scale).unionByName(
        missing_percent(products.select(*PRODUCT_COLUMNS), "products", scale)
    )


def _rating_moments_by_product(reviews: DataFrame, products: DataFrame, extra: list[str]) -> DataFrame:
    """Per priced, reviewed product: price, rating count, rating sums and extremes."""
    totals = review_rating_totals(reviews).where(F.col("rated_rows") > 0)
    priced = products.where(F.col("price").isNotNull()).select("asin", "price", *extra)
    return priced.join(totals, "asin", "inner")


def _pearson_agg(group_cols: list[str], moments: DataFrame) -> DataFrame:
    """Correlation of (price, rating) with each product weighted by its rating count.

    Prices and ratings are taken relative to their means before anything is
    multiplied; sums of large squares would lose the digits that matter.
    """
    n = F.col("rated_rows").cast("double")
    means = moments.groupBy(*group_cols).agg(
        (F.sum(n * F.col("price")) / F.sum(n)).alias("_mean_price"), (F.sum("rating_sum") / F.sum(n)).alias("_mean_rating")
    )
    if group_cols:
        same = F.lit(True)
        for c in group_cols:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        moments = moments.join(means.withColumnsRenamed({c: f"_{c}" for c in group_cols}), same)
    else:
        mean = means.select(F.struct("_mean_price", "_mean_rating").alias("m")).scalar()
        moments = moments.withColumn("_m", mean).select("*", "_m.*")
    x, my = F.col("price") - F.col("_mean_price"), F.col("_mean_rating")
    y_sum = F.col("rating_sum") - n * my
    sums = moments.groupBy(*group_cols).agg(
        F.sum("rated_rows").alias("pairs"),
        F.sum(n * x).alias("sx"),
        F.sum(n * x * x).alias("sxx"),
        F.sum(y_sum).alias("sy"),
        F.sum(F.col("rating_sq_sum") - 2 * my * F.col("rating_sum") + n * my * my).alias("syy"),
        F.sum(x * y_sum).alias("sxy"),
        (F.min("price") == F.max("price")).alias("x_const"),
        (F.min("rating_min") == F.max("rating_max")).alias("y_const"),
    )
    pairs = F.col("pairs").cast("double")
    return sums.select(
        *group_cols,
        F.col("pairs").cast("bigint").alias("pairs"),
        pearson_from_moments(
            pairs, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"),
            F.col("x_const"), F.col("y_const"),
        ).alias("correlation"),
    )


def price_rating_correlation(reviews: DataFrame, products: DataFrame, scale: int | None = 2) -> DataFrame:
    """One row: number of (price, rating) observations and their Pearson correlation."""
    moments = _rating_moments_by_product(reviews, products, [])
    per_all = _pearson_agg([], moments)
    return per_all.select(
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        report_round(F.col("correlation"), scale).alias("correlation"),
    )


def price_rating_correlation_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per exact top category with observations: pairs and unrounded correlation."""
    cats = products.select("asin", "price", P.top_category("categories").alias("category"))
    moments = _rating_moments_by_product(reviews, cats, ["category"])
    return _pearson_agg(["category"], moments)


def price_summary(products: DataFrame, scale: int | None = 2) -> DataFrame:
    """count, mean, std, linear median, min and max of the non-NULL prices."""
    prices = products.select("price")
    moments = prices.agg(
        F.count("price").alias("count"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    median = exact_quantiles(prices, "price", [0.5], ["median"], interpolation="linear")
    return side_by_side([moments, median]).select(
        F.col("count").cast("bigint").alias("count"),
        *[report_round(F.col(c), scale).alias(c) for c in ["mean", "std", "median", "min", "max"]],
    )


def category_counts(products: DataFrame, repairs: dict[str, str] | None = None) -> DataFrame:
    """Products per cleaned top-level label ('' for products without one), most frequent first.

    The sort runs over the aggregated labels only (one row per label).
    """
    return (
        products.select(P.category_label("categories", repairs).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("category"))
    )


def review_key_counts(reviews: DataFrame) -> DataFrame:
    """Review rows per non-NULL product key."""
    return reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows")
    )


def unknown_review_keys(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Product keys named by reviews but absent from the catalogue, with row counts."""
    return review_key_counts(reviews).join(products.select("asin"), "asin", "left_anti")


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows whose asin is NULL or names no product, columns unchanged.

    The keys that name no product are found from per-key review counts (a
    shuffle of one row per key and task); the rows that hold them follow by a
    semi-join, which adaptive execution turns into a map-side filter or splits by
    key, as the sizes ask for.  Rows without a key do not enter the join.
    """
    rows = reviews.select(*REVIEW_COLUMNS)
    unknown = unknown_review_keys(reviews, products).select("asin")
    named = rows.where(F.col("asin").isNotNull()).join(unknown, "asin", "left_semi").select(*REVIEW_COLUMNS)
    return named.unionAll(rows.where(F.col("asin").isNull()))


def products_without_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(asin, title, price) of catalogue products that no review names."""
    reviewed = review_key_counts(reviews).select("asin")
    return products.select("asin", "title", "price").join(reviewed, "asin", "left_anti")


def unknown_product_mentions(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per key absent from the catalogue: review rows and related-list mentions."""
    from_reviews = review_key_counts(reviews)
    from_lists = graph.related_target_counts(products).withColumnRenamed("target", "asin")
    both = from_reviews.join(from_lists, "asin", "full")
    return both.join(products.select("asin"), "asin", "left_anti").select(
        "asin",
        F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_rows"),
        F.coalesce("related_mentions", F.lit(0)).cast("bigint").alias("related_mentions"),
    )


def duplicate_product_rows(raw_products: DataFrame) -> DataFrame:
    """Product keys delivered in more than one row of the raw catalogue."""
    return (
        raw_products.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def most_reviewed_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product keys with most review rows and whether each is in the catalogue."""
    top = review_key_counts(reviews).orderBy(F.desc("review_rows"), F.asc("asin")).limit(k)
    # ``top`` holds at most k rows: a bounded broadcast for the catalogue check
    # and a bounded single-partition window for the rank.
    known = products.select("asin", F.lit(True).alias("_known")).join(
        F.broadcast(top.select("asin")), "asin", "left_semi"
    )
    w = Window.orderBy(F.desc("review_rows"), F.asc("asin"))
    return top.join(known, "asin", "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "asin",
        F.col("review_rows").alias("reviews"),
        F.coalesce("_known", F.lit(False)).alias("in_catalog"),
    )


def _exists_flag(df: DataFrame, name: str) -> DataFrame:
    """One row, 1 if ``df`` has any row else 0; stops reading after the first row."""
    return df.limit(1).agg(F.count(F.lit(1)).cast("int").alias(name))


def quality_report(
    reviews: DataFrame,
    products: DataFrame,
    scale: int | None = 2,
    hot_share: float | None = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """The six-part report as one row of maps and scalars (q1 to q6)."""
    missing = missing_value_report(reviews, products, scale)

    def pct_map(table: str):
        return missing.where(F.col("table_name") == table).agg(
            F.map_from_entries(
                F.collect_list(F.struct("column_name", "percent_missing"))
            ).alias(f"q1_{table}")
        )

    q2 = price_rating_correlation(reviews, products, scale).select(F.col("correlation").alias("q2"))
    q3 = price_summary(products, scale).select(
        F.create_map(
            F.lit("mean"), F.col("mean"), F.lit("std"), F.col("std"), F.lit("50%"), F.col("median"),
            F.lit("min"), F.col("min"), F.lit("max"), F.col("max"),
        ).alias("q3")
    )
    # Category labels are few (bounded by the category vocabulary), so their
    # counts fit one map value, listed most frequent first.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), "category", "count")))
    q4 = category_counts(products).agg(
        F.map_from_entries(F.transform(ranked, lambda e: F.struct(e["category"], e["count"]))).alias("q4")
    )
    keyless = reviews.where(F.col("asin").isNull()).select("asin")
    q5 = _exists_flag(unknown_review_keys(reviews, products).select("asin").unionAll(keyless), "q5")
    q6 = _exists_flag(graph.dangling_related(products, hot_share), "q6")
    out = side_by_side([pct_map("products"), pct_map("reviews"), q2, q3, q4, q5, q6])
    return out.select(
        F.col("q1_products").cast("map<string,double>"),
        F.col("q1_reviews").cast("map<string,double>"),
        F.col("q2").cast("double"),
        F.col("q3").cast("map<string,double>"),
        F.col("q4").cast("map<string,bigint>"),
        F.col("q5").cast("int"),
        F.col("q6").cast("int"),
    )
