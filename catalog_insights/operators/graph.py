"""The product graph held in ``related``: edges, in-degrees and neighbour lookups.

The graph is stored as adjacency lists keyed by relation name.  Exploding it
gives one edge per list element.  Popular products appear in very many lists,
so lookups of an edge's target use ``joins.join_unique_side``, which salts
the edges of hot targets over many tasks; counts per target are aggregated
before they meet the catalogue, so those joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_insights.functions import products as P
from catalog_insights.operators.joins import DEFAULT_HOT_SHARE, hot_key_salts, join_unique_side
from catalog_insights.operators.staging import stored

DAMPING = 0.85
# Steps between two looks at how far importances still move, and the greatest relative move to stop at.
STEPS = 4
TOLERANCE = 2e-4
# Most links of one product that travel in one row.
LINKS_PER_ROW = 1024


def related_edges(products: DataFrame) -> DataFrame:
    """(asin, relation, position, target): one row per list element, 1-based position."""
    lists = products.select("asin", F.explode("related").alias("relation", "_list"))
    return lists.select(
        "asin", "relation", F.posexplode("_list").alias("_pos", "target")
    ).select("asin", "relation", (F.col("_pos") + 1).cast("int").alias("position"), "target")


def product_related_ids(products: DataFrame) -> DataFrame:
    """(asin, ids): every non-NULL related key of each product with a related map, sorted, repeats kept."""
    return products.where(F.col("related").isNotNull()).select(
        "asin", P.related_ids("related").alias("ids")
    )


def _catalog_keys(products: DataFrame, name: str = "target") -> DataFrame:
    return products.select(F.col("asin").alias(name))


def lookup_target_prices(
    members: DataFrame, products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE
) -> DataFrame:
    """Attach ``target_price`` to list members whose target is a priced catalogue product.

    ``members`` holds (asin, position, target); a member is identified by its
    source product and list position, which spreads a popular target's
    mentions over the salted join.
    """
    prices = products.where(F.col("price").isNotNull()).select(
        F.col("asin").alias("target"), F.col("price").alias("target_price")
    )
    hot = hot_key_salts(members, "target", hot_share) if hot_share else []
    identity = [F.col(c) for c in members.columns if c != "target"]
    return join_unique_side(members, prices, "target", "inner", hot, spread=identity)


def related_neighbor_prices(products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """Per product and relation: listed elements, known elements, mean known price."""
    lists = products.select("asin", F.explode("related").alias("relation", "_list"))
    listed = lists.select("asin", "relation", F.coalesce(F.size("_list"), F.lit(0)).cast("bigint").alias("listed"))
    members = lists.select("asin", "relation", F.posexplode("_list").alias("position", "target"))
    catalog = products.select(F.col("asin").alias("target"), F.col("price").alias("target_price"),
                              F.lit(True).alias("_known"))
    hot = hot_key_salts(members, "target", hot_share) if hot_share else []
    looked_up = join_unique_side(
        members.where(F.col("target").isNotNull()), catalog, "target", "inner", hot,
        spread=[F.col("asin"), F.col("relation"), F.col("position")],
    )
    stats = looked_up.groupBy("asin", "relation").agg(
        F.count(F.lit(1)).alias("known"), F.avg("target_price").alias("mean_price")
    )
    return listed.join(stats, ["asin", "relation"], "left").select(
        "asin", "relation", "listed",
        F.coalesce("known", F.lit(0)).cast("bigint").alias("known"), "mean_price",
    )


def dangling_related(products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """(asin, relation, target, occurrences) for elements that are NULL or name no product."""
    edges = related_edges(products)
    grouped = edges.groupBy("asin", "relation", "target").agg(F.count(F.lit(1)).alias("occurrences"))
    hot = hot_key_salts(grouped, "target", hot_share) if hot_share else []
    dangling = join_unique_side(
        grouped, _catalog_keys(products), "target", "left_anti", hot,
        spread=[F.col("asin"), F.col("relation")],
    )
    return dangling.select("asin", "relation", "target", "occurrences")


def related_in_degree(products: DataFrame) -> DataFrame:
    """Per (target, relation) that names a catalogue product: distinct sources and mentions."""
    edges = related_edges(products).where(F.col("target").isNotNull())
    per_source = edges.groupBy("target", "relation", "asin").agg(F.count(F.lit(1)).alias("_n"))
    per_target = per_source.groupBy("target", "relation").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("_n").alias("mentions")
    )
    return per_target.join(_catalog_keys(products), "target", "left_semi")


def related_target_counts(products: DataFrame) -> DataFrame:
    """Per non-NULL target key: occurrences across all lists of all relations."""
    return (
        related_edges(products)
        .where(F.col("target").isNotNull())
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("related_mentions"))
    )


def related_rating_gap(reviews: DataFrame, products: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE) -> DataFrame:
    """Per product and relation: its mean rating minus the mean of the mean ratings of the products listed.

    Every mention counts; mentions without a rated catalogue product are skipped.
    A gap below 1e-12 is rounding and counts as 0.
    """
    rating = F.nanvl("overall", F.lit(None).cast("double"))
    rated = reviews.where("asin is not null").groupBy("asin").agg(F.avg(rating).alias("mean_rating"))
    means = products.select("asin").join(rated.where("mean_rating is not null"), "asin")
    edges = related_edges(products).where("target is not null").groupBy("asin", "relation", "target").agg(F.count("*").alias("n"))
    hot = hot_key_salts(edges, "target", hot_share) if hot_share else []
    named = join_unique_side(edges, means.withColumnRenamed("asin", "target"), "target", "inner", hot, spread=[F.col("asin"), F.col("relation")])
    listed = named.groupBy("asin", "relation").agg((F.sum(F.col("n") * F.col("mean_rating")) / F.sum("n")).alias("related_mean_rating"))
    relations = products.select("asin", F.explode(F.map_keys("related")).alias("relation"))
    gap = F.col("mean_rating") - F.col("related_mean_rating")
    return relations.join(means, "asin", "left").join(listed, ["asin", "relation"], "left").select(
        "asin", "relation", "mean_rating", "related_mean_rating", F.when(F.abs(gap) < 1e-12, 0.0).otherwise(gap).alias("rating_gap")
    )


def product_links(products: DataFrame, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Distinct (asin, target) where any list of ``asin`` names another catalogue product."""
    named = related_edges(products).where("target is not null and target != asin").select("asin", "target").distinct()
    return join_unique_side(named, _catalog_keys(products), "target", "left_semi", hot_key_salts(named, "target", hot_share), spread=[F.col("asin")])


def product_importance(products: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every product in the graph of related products, and the number of products that link to it.

    Importance is passed on along links until no product's share moves by more than ``TOLERANCE`` within
    ``STEPS`` steps.  What products without links would spread evenly changes all others in
    proportion, so the steps leave it out and the shares are scaled to a sum of 1 at the end.
    """
    links = stored(product_links(products))
    degree = links.groupBy("asin").agg(F.count("*").alias("n"))
    row = F.pmod(F.xxhash64("target"), F.ceil(F.col("n") / LINKS_PER_ROW))
    dealt = join_unique_side(links, degree, "asin", "inner", hot_key_salts(links, "asin"), spread=[F.col("target")])
    lists = stored(dealt.groupBy("asin", "n", row.alias("row")).agg(F.collect_list("target").alias("targets")))
    n_products, n_named = products.count(), links.select("target").distinct().count()
    # Products that nobody links to keep 1 and need no row.
    worth, total = None, float(n_products)
    while True:
        before = worth
        for _ in range(STEPS):
            giving = lists.withColumn("worth", F.lit(1.0)) if worth is None else lists.join(worth.select("asin", "worth"), "asin", "left")
            given = giving.select(F.explode("targets").alias("asin"), (F.coalesce("worth", F.lit(1.0)) / F.col("n")).alias("part"))
            worth = given.groupBy("asin").agg((F.lit(1.0) + damping * F.sum("part")).alias("worth"))
        old = before.select("asin", F.col("worth").alias("old")) if before is not None else worth.select("asin", F.lit(1.0).alias("old"))
        worth = stored(worth.join(old, "asin", "left"))
        new_total = (worth.agg(F.sum("worth")).first()[0] or 0.0) + n_products - n_named
        moved = F.abs(F.col("worth") / F.col("old") * (total / max(new_total, 1.0)) - 1)
        change = max(worth.agg(F.max(moved)).first()[0] or 0.0, abs(total / max(new_total, 1.0) - 1) if n_named < n_products else 0.0)
        total = new_total
        if change < TOLERANCE:
            break
    links_in = links.groupBy("target").agg(F.count("*").alias("links_in")).withColumnRenamed("target", "asin")
    found = products.select("asin").join(worth.select("asin", "worth"), "asin", "left").join(links_in, "asin", "left")
    return found.select("asin", (F.coalesce("worth", F.lit(1.0)) / total).alias("importance"), F.coalesce("links_in", F.lit(0)).cast("bigint").alias("links_in"))
