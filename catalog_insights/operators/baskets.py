"""Products that go together: reviewed by the same people, or listed as bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.operators.joins import DEFAULT_HOT_SHARE, hot_key_salts, join_unique_side
from catalog_insights.operators.staging import stored

TOP_PARTNERS = 10
# Most products of one reviewer that are paired in one step.
BLOCK_PRODUCTS = 256
# A set of products is frequent in this many of 1000 baskets, and in this many baskets.
FREQUENT_PER_MILLE = 5
FREQUENT_BASKETS = 5


def reviewed_products(reviews: DataFrame, products: DataFrame, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Distinct (reviewerID, asin) of the reviews of catalogue products; rows without reviewer are left out."""
    pairs = reviews.where("reviewerID is not null and asin is not null").select("reviewerID", "asin").distinct()
    hot = hot_key_salts(pairs, "asin", hot_share)
    return join_unique_side(pairs, products.select("asin"), "asin", "left_semi", hot, spread=[F.col("reviewerID")])


def shared_reviewer_counts(pairs: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``a, b, shared_reviewers`` for every two products, a < b, that some reviewer has in common.

    ``pairs`` comes from ``reviewed_products``.  Each reviewer's products are dealt into
    blocks of about ``block_products``, and every two blocks meet under a key of their own,
    so that a very busy reviewer's pairs are made by many tasks.  Tasks add up equal
    pairs before the shuffle.
    """
    counts = pairs.groupBy("reviewerID").agg(F.count("*").alias("n")).where("n > 1")
    busy = counts.select("reviewerID", F.ceil(F.col("n") / block_products).cast("int").alias("blocks"))
    hot = hot_key_salts(pairs, "reviewerID")
    dealt = join_unique_side(pairs, busy, "reviewerID", "inner", hot, spread=[F.col("asin")])
    block = F.pmod(F.xxhash64("asin"), F.col("blocks")).cast("int")
    lists = dealt.groupBy("reviewerID", "blocks", block.alias("block")).agg(F.collect_list("asin").alias("items"))
    # Block i meets block j under the key (smaller, greater); it comes first where it is the smaller one.
    met = lists.select("reviewerID", "block", "items", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keyed = met.select("reviewerID", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "items")
    sides = keyed.groupBy("reviewerID", "i", "j").agg(
        F.max(F.when(F.col("block") == F.col("i"), F.col("items"))).alias("left"),
        F.max(F.when(F.col("block") == F.col("j"), F.col("items"))).alias("right"),
    )
    two = sides.select(F.explode("left").alias("x"), "right", (F.col("i") == F.col("j")).alias("same"))
    two = two.select("x", "same", F.explode("right").alias("y")).where("x != y and (not same or x < y)")
    return two.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("shared_reviewers"))


def also_reviewed_products(reviews: DataFrame, products: DataFrame, top: int = TOP_PARTNERS) -> DataFrame:
    """For each catalogue product, the ``top`` others that most of its reviewers also reviewed.

    Several reviews of a product by one reviewer count once; ties go to the smaller key.
    """
    counts = shared_reviewer_counts(reviewed_products(reviews, products))
    both = counts.select(F.explode(F.array(F.struct(F.col("a").alias("asin"), F.col("b").alias("also_reviewed")),
                                           F.struct(F.col("b").alias("asin"), F.col("a").alias("also_reviewed")))).alias("p"), "shared_reviewers")
    order = Window.partitionBy("asin").orderBy(F.desc("shared_reviewers"), F.asc("also_reviewed"))
    ranked = both.select("p.*", "shared_reviewers").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("asin", "rank", "also_reviewed", "shared_reviewers")


def frequent_sets(baskets: DataFrame, least: int, n_baskets: int) -> DataFrame:
    """``items`` (sorted) and ``baskets`` for every set of products that at least ``least`` of the ``items`` lists hold."""
    # The estimator rounds share times baskets up; half a basket less keeps that exact.
    growth = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.0) / n_baskets, minConfidence=1.0)
    return growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def also_bought_rules(products: DataFrame, relation: str = "also_bought") -> DataFrame:
    """Which products are bought together: a rule for each frequent set of two or more and each of its members.

    A basket is the set of keys in a product's ``relation`` list.  Rules have ``antecedent`` (the other
    members, sorted), ``consequent``, ``baskets`` and ``support`` of the whole set, ``confidence`` and
    ``lift``.  A frequent product is in at least one basket of 200, so there are few of them
    however large the catalogue is.
    """
    members = F.array_distinct(F.filter(P.relation_list("related", relation), lambda x: x.isNotNull()))
    baskets = stored(products.select(members.alias("items")).where("size(items) > 0"))
    n = baskets.count()
    if not n:
        return products.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, baskets bigint, support double, confidence double, lift double"
        )
    sets = stored(frequent_sets(baskets, max(FREQUENT_BASKETS, -(-n * FREQUENT_PER_MILLE // 1000)), n))
    rules = sets.where("size(items) > 1").select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("single"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / n).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("single") / n)).alias("lift"),
    )
