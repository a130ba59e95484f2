"""Per-product features: ratings, categories, sales ranks, neighbour prices, imputation.

Every function takes DataFrames whose products are already one row per key
(see ``sources.tables.distinct_products``) and returns one row per product.
Reviews are always aggregated per product key before they meet the catalogue,
so the join sees one row per key on both sides and a product holding a large
share of the reviews cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.functions import reviews as R
from catalog_insights.operators import graph
from catalog_insights.operators.joins import DEFAULT_HOT_SHARE, hot_key_salts, join_unique_side
from catalog_insights.operators.stats import exact_quantiles, measure_summary, side_by_side


# --- ratings -----------------------------------------------------------------

def review_rating_totals(reviews: DataFrame) -> DataFrame:
    """Per non-NULL product key: review rows, present ratings and their sum."""
    rated = reviews.where(F.col("asin").isNotNull()).select(
        "asin", R.present_rating("overall").alias("r")
    )
    return rated.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("r").alias("rated_rows"),
        F.sum("r").alias("rating_sum"),
        F.sum(F.col("r") * F.col("r")).alias("rating_sq_sum"),
        F.min("r").alias("rating_min"),
        F.max("r").alias("rating_max"),
    )


def product_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with meanRating and countRating of its present ratings.

    Both are NULL when no review names the product; countRating is 0 and
    meanRating NULL when reviews exist but none has a present rating.
    """
    per_key = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.avg(R.present_rating("overall")).alias("meanRating"),
        F.count(R.present_rating("overall")).alias("countRating"),
    )
    return products.select("asin").join(per_key, "asin", "left")


def product_ratings_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summary record of product_ratings: product count, and mean, variance and NULLs of both measures."""
    return measure_summary(product_ratings(reviews, products), ["meanRating", "countRating"])


def product_rating_distribution(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Star histogram (1 to 5) of every catalogue product named by a review."""
    o = F.col("overall")
    per_key = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        *[F.count_if(o == float(k)).alias(f"stars_{k}") for k in range(1, 6)]
    )
    return per_key.join(products.select("asin"), "asin", "left_semi")


# --- categories and sales ranks ------------------------------------------------

def product_top_category(products: DataFrame) -> DataFrame:
    """(asin, category, category_label): the exact top category and the cleaned label used for counts."""
    return products.select(
        "asin",
        P.top_category("categories").alias("category"),
        P.category_label("categories").alias("category_label"),
    )


def category_sales_features(products: DataFrame) -> DataFrame:
    """(asin, category, bestSalesCategory, bestSalesRank) for every product."""
    best = P.best_sales_entry("salesRank")
    return products.select(
        "asin",
        P.top_category("categories").alias("category"),
        best["category"].alias("bestSalesCategory"),
        best["rank"].alias("bestSalesRank"),
    )


def category_sales_report(products: DataFrame) -> DataFrame:
    """Category and sales-rank summary record.

    The rank statistics cover every non-NULL rank of every map entry (not only
    each product's best one), and the distinct sales categories count every
    key, including keys whose rank is NULL.
    """
    cat = P.top_category("categories")
    base = products.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.count_if(cat.isNull()).alias("numNulls_category"),
        F.count_distinct(cat).alias("countDistinct_category"),
        F.count_if(F.col("salesRank").isNull() | (F.size("salesRank") == 0)).alias(
            "numNulls_bestSalesCategory"
        ),
    )
    entries = products.select(F.explode("salesRank").alias("k", "v"))
    ranks = entries.agg(
        F.avg("v").alias("mean_bestSalesRank"),
        F.var_samp("v").alias("variance_bestSalesRank"),
        F.count_distinct("k").alias("countDistinct_bestSalesCategory"),
    )
    joined = side_by_side([base, ranks])
    return joined.select(
        F.col("count_total").cast("bigint"),
        F.col("mean_bestSalesRank").cast("double"),
        F.col("variance_bestSalesRank").cast("double"),
        F.col("numNulls_category").cast("bigint"),
        F.col("countDistinct_category").cast("bigint"),
        F.col("numNulls_bestSalesCategory").cast("bigint"),
        F.col("countDistinct_bestSalesCategory").cast("bigint"),
    )


def sales_category_summary(products: DataFrame) -> DataFrame:
    """Per sales-rank category: products carrying it, products ranked in it, best and mean rank."""
    entries = products.select(F.explode("salesRank").alias("salesCategory", "rank"))
    return entries.groupBy("salesCategory").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("rank").alias("ranked_products"),
        F.min("rank").alias("min_rank"),
        F.avg("rank").alias("mean_rank"),
    )


def rating_summary_by(reviews: DataFrame, products: DataFrame, group: Column, name: str) -> DataFrame:
    """Per product group (NULL is a group): products, prices, review rows and ratings.

    Reviews are reduced per product key first, so each product meets its
    group once however many reviews it has.
    """
    keyed = products.select("asin", "price", group.alias(name))
    joined = keyed.join(review_rating_totals(reviews), "asin", "left")
    return joined.groupBy(name).agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price").alias("priced_products"),
        F.avg("price").alias("mean_price"),
        F.coalesce(F.sum("review_rows"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("rated_rows"), F.lit(0)).cast("bigint").alias("rated_reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated_rows")).alias("mean_rating"),
    )


def category_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per exact top category (NULL is a group): products, prices, reviews, ratings."""
    return rating_summary_by(reviews, products, P.top_category("categories"), "category")


def brand_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand as written (NULL is a group): products, prices, reviews, ratings."""
    return rating_summary_by(reviews, products, F.col("brand"), "brand")


# --- neighbour prices -------------------------------------------------------------

def relation_features(
    products: DataFrame,
    relation: str,
    mean_name: str,
    count_name: str,
    hot_share: float | None = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Length of the list under exactly ``relation`` and the mean price of its known, priced members."""
    lists = products.select("asin", P.relation_list("related", relation).alias("_list"))
    members = lists.select("asin", F.posexplode("_list").alias("position", "target"))
    priced = graph.lookup_target_prices(members, products, hot_share=hot_share)
    means = priced.groupBy("asin").agg(F.avg("target_price").alias(mean_name))
    return lists.select("asin", F.size("_list").cast("bigint").alias(count_name)).join(
        means, "asin", "left"
    ).select("asin", mean_name, count_name)


def also_viewed_features(products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """(asin, meanPriceAlsoViewed, countAlsoViewed) for every product."""
    return relation_features(products, "also_viewed", "meanPriceAlsoViewed", "countAlsoViewed", hot_share)


def also_bought_features(products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """(asin, meanPriceAlsoBought, countAlsoBought) for every product."""
    return relation_features(products, "also_bought", "meanPriceAlsoBought", "countAlsoBought", hot_share)


def also_viewed_report(products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """Summary record of also_viewed_features: product count, and mean, variance and NULLs of both measures."""
    return measure_summary(
        also_viewed_features(products, hot_share), ["meanPriceAlsoViewed", "countAlsoViewed"]
    )


# --- imputation -------------------------------------------------------------------

def price_fill_values(products: DataFrame) -> DataFrame:
    """One row: priced products, their mean price and their lower median price."""
    moments = products.agg(
        F.count("price").alias("priced_products"), F.avg("price").alias("mean_price")
    )
    median = exact_quantiles(
        products.select("price"), "price", [0.5], ["lower_median_price"], interpolation="lower"
    )
    return side_by_side([moments, median]).select("priced_products", "mean_price", "lower_median_price")


def impute_products(products: DataFrame) -> DataFrame:
    """Prices filled with the mean and the lower median; NULL titles become 'unknown'.

    The two fill values come from one single-row result used as scalar
    subqueries: computed once, inlined into the row projection, no join.
    """
    mean_price, median_price = _fill_prices(products)
    return products.select(
        "asin",
        F.coalesce("price", mean_price).alias("meanImputedPrice"),
        F.coalesce("price", median_price).alias("medianImputedPrice"),
        F.coalesce("title", F.lit("unknown")).alias("unknownImputedTitle"),
    )


def _fill_prices(products: DataFrame):
    """Both fill prices from one scalar subquery, evaluated once."""
    fills = price_fill_values(products).select(F.struct("mean_price", "lower_median_price").alias("f")).scalar()
    return fills.getField("mean_price"), fills.getField("lower_median_price")


def impute_products_report(products: DataFrame) -> DataFrame:
    """Summary record of impute_products, plus the number of titles equal to 'unknown'."""
    imputed = impute_products(products)
    unknown = F.count_if(F.col("unknownImputedTitle") == F.lit("unknown")).alias("numUnknowns_unknownImputedTitle")
    return measure_summary(imputed, ["meanImputedPrice", "medianImputedPrice"], extra=[unknown])


def price_quantiles(products: DataFrame, probs: list[float] | None = None) -> DataFrame:
    """Exact deciles: for each p, the smallest price with at least p*n prices at or below it."""
    probs = probs or [round(0.1 * i, 1) for i in range(1, 10)]
    names = [f"q{i}" for i in range(len(probs))]
    wide = exact_quantiles(products.select("price"), "price", probs, names, interpolation="lower")
    return _long_quantiles(wide, probs, names)


def price_quantiles_approx(
    products: DataFrame, probs: list[float] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate deciles from Spark's quantile sketch; rank error about n/accuracy."""
    probs = probs or [round(0.1 * i, 1) for i in range(1, 10)]
    names = [f"q{i}" for i in range(len(probs))]
    sketch = products.where(F.col("price").isNotNull() & ~F.isnan("price")).agg(
        F.percentile_approx("price", probs, accuracy).alias("_q")
    )
    wide = sketch.where(F.col("_q").isNotNull()).select(
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
    return _long_quantiles(wide, probs, names)


def _long_quantiles(wide: DataFrame, probs: list[float], names: list[str]) -> DataFrame:
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(float(p)).alias("quantile"), F.col(n).cast("double").alias("price"))
                    for p, n in zip(probs, names)
                ]
            )
        )
    ).where(F.col("price").isNotNull())


# --- combined feature table ----------------------------------------------------

def product_feature_table(reviews: DataFrame, products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """One row per product joining the rating, category, neighbour and imputation features.

    Every part reads the same de-duplicated catalogue: the per-product columns come from one projection of it, the two fill
    prices from scalar subqueries over it, and the rating and
    neighbour aggregates are keyed by ``asin`` like the catalogue itself, so
    the joins need no further shuffle of the catalogue.
    """
    catalog = products.select("asin", "title", "price", "categories", "salesRank", "related")
    best = P.best_sales_entry("salesRank")
    base = catalog.select(
        "asin",
        "price",
        P.top_category("categories").alias("category"),
        best["category"].alias("bestSalesCategory"),
        best["rank"].alias("bestSalesRank"),
        F.coalesce("title", F.lit("unknown")).alias("unknownImputedTitle"),
    )
    mean_price, median_price = _fill_prices(catalog)
    ratings = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.avg(R.present_rating("overall")).alias("meanRating"),
        F.count(R.present_rating("overall")).alias("countRating"),
    )
    neighbours = also_viewed_features(catalog, hot_share).select("asin", "meanPriceAlsoViewed", "countAlsoViewed")
    out = base.join(ratings, "asin", "left").join(neighbours, "asin", "left")
    return out.select(
        "asin", "meanRating", "countRating", "category", "bestSalesCategory", "bestSalesRank",
        "meanPriceAlsoViewed", "countAlsoViewed",
        F.coalesce("price", mean_price).alias("meanImputedPrice"),
        F.coalesce("price", median_price).alias("medianImputedPrice"),
        "unknownImputedTitle",
    )


def product_rating_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product and review year: review rows, present ratings and their mean.

    Rows whose year cannot be read form a NULL-year group.  Reviews are reduced
    per (product, year) before the catalogue check, so the semi-join sees at
    most one row per product and year.
    """
    per_year = reviews.where(F.col("asin").isNotNull()).select(
        "asin", R.review_year("reviewTime").alias("review_year"), R.present_rating("overall").alias("r")
    ).groupBy("asin", "review_year").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("r").alias("rated_reviews"),
        F.avg("r").alias("mean_rating"),
    )
    return per_year.join(products.select("asin"), "asin", "left_semi")


def reviewer_rating_bias(reviews: DataFrame, products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """Per reviewer: how far their ratings sit above or below each product's mean rating.

    Only present ratings of catalogue products count.  Reviews are first
    reduced to (reviewer, product) pairs; the pairs then meet the products'
    mean ratings in a join salted on popular products, and per reviewer the
    sum of (rating - product mean) is divided by the number of rated reviews.
    """
    rated = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).select(
        "reviewerID", "asin", R.present_rating("overall").alias("r")
    ).where(F.col("r").isNotNull())
    pairs = rated.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r").alias("s")
    )
    means = rated.groupBy("asin").agg(F.avg("r").alias("product_mean")).join(
        products.select("asin"), "asin", "left_semi"
    )
    hot = hot_key_salts(pairs, "asin", hot_share) if hot_share else []
    joined = join_unique_side(pairs, means, "asin", "inner", hot, spread=[F.col("reviewerID")])
    return joined.groupBy("reviewerID").agg(
        F.sum("n").alias("rated_reviews"),
        (F.sum(F.col("s") - F.col("n") * F.col("product_mean")) / F.sum("n")).alias("mean_bias"),
    )


def category_monthly_volume(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per exact top category and UTC review month: review rows, rated reviews and mean rating.

    Only reviews of catalogue products count; a review without a readable time
    falls in a NULL month, and products without a category in a NULL category.
    Reviews are reduced per (product, month) before they meet the catalogue.
    """
    per_month = reviews.where(F.col("asin").isNotNull()).select(
        "asin",
        F.date_trunc("month", R.review_date("unixReviewTime")).cast("date").alias("review_month"),
        R.present_rating("overall").alias("r"),
    ).groupBy("asin", "review_month").agg(
        F.count(F.lit(1)).alias("n"), F.count("r").alias("rn"), F.sum("r").alias("s")
    )
    cats = products.select("asin", P.top_category("categories").alias("category"))
    return per_month.join(cats, "asin", "inner").groupBy("category", "review_month").agg(
        F.sum("n").alias("reviews"),
        F.sum("rn").alias("rated_reviews"),
        F.try_divide(F.sum("s"), F.sum("rn")).alias("mean_rating"),
    )
