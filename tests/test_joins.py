"""The hot-key split join returns exactly what a plain join returns."""

import pytest

from catalog_insights.operators.joins import hot_keys, join_unique_side


@pytest.fixture(scope="module")
def skewed(spark):
    # One key owns most rows; NULL keys and keys missing from the unique side too.
    big = [("hot", i) for i in range(300)] + [(f"k{i % 20}", i) for i in range(100)] + [(None, i) for i in range(5)]
    big += [("missing", 1), ("hot2", 2)] * 10
    unique = [("hot", "H"), ("hot2", "H2")] + [(f"k{i}", f"v{i}") for i in range(0, 20, 2)]
    return (spark.createDataFrame(big, "key string, n int"), spark.createDataFrame(unique, "key string, val string"))


def test_hot_keys_are_bounded(skewed):
    big, _ = skewed
    # 425 rows: "hot" holds 300, "missing" and "hot2" 10 each, every k* 5, and 5 keys are NULL.
    for share in (0.5, 0.05, 0.02, 0.01):
        found = hot_keys(big, "key", share)
        truly_hot = {"hot"} | ({"hot2", "missing"} if share <= 10 / 425 else set())
        truly_hot |= {f"k{i}" for i in range(20)} if share <= 5 / 425 else set()
        assert truly_hot <= set(found)
        assert None not in found and len(found) <= 1 / share
    assert len(hot_keys(big, "key", 0.9)) <= 1
    assert len(hot_keys(big, "key", 0.01)) <= 101


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(skewed, how):
    big, unique = skewed
    hot = hot_keys(big, "key", 0.02)
    assert "hot" in hot
    split = sorted(map(tuple, join_unique_side(big, unique, "key", how, hot).collect()), key=repr)
    plain = sorted(map(tuple, big.join(unique, "key", how).collect()), key=repr)
    assert split == plain


def test_copies_read_from_files_get_distinct_identities(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from catalog_insights.operators.joins import file_row_identity, row_identity

    path = os.path.join(scratch_dir, "copies")
    spark.createDataFrame([("hot", 1)] * 200, "key string, n int").coalesce(1).write.parquet(path)
    copies = spark.read.parquet(path).where("n = 1").select("key")
    salts = copies.select(F.pmod(F.xxhash64(*file_row_identity()), F.lit(32)).alias("s"))
    assert salts.distinct().count() > 16
    built = spark.createDataFrame([("hot", 1)] * 5, "key string, n int")
    assert [c._jc.toString() for c in row_identity(built)] == ["key", "n"]


def test_salts_follow_each_keys_share(skewed):
    from catalog_insights.operators.joins import hot_key_salts

    big, unique = skewed
    # 425 rows: "hot" holds 300, so at 8 partitions it needs ceil(300 * 8 / 425) = 6 salts.
    salts = hot_key_salts(big, "key", 0.02, partitions=8)
    assert salts.get("hot") == 6
    assert all(1 < n <= 8 for n in salts.values())
    assert hot_key_salts(big, "key", 0.02, partitions=400)["hot"] == 283
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = sorted(map(tuple, join_unique_side(big, unique, "key", how, salts).collect()), key=repr)
        plain = sorted(map(tuple, big.join(unique, "key", how).collect()), key=repr)
        assert split == plain


def test_orphans_match_plain_anti_join(spark, sf001_dir):
    from catalog_insights.operators import quality
    from catalog_insights.sources import tables

    reviews, products = tables.reviews(spark, sf001_dir), tables.products(spark, sf001_dir, ["asin"])
    plain = reviews.join(products, "asin", "left_anti").select(*tables.REVIEW_COLUMNS)
    assert sorted(map(repr, quality.orphan_reviews(reviews, products).collect())) == sorted(map(repr, plain.collect()))


def test_null_keys_skip_the_join(spark):
    big = spark.createDataFrame([(None, i) for i in range(50)] + [("a", 50), ("b", 51)], "key string, n int")
    unique = spark.createDataFrame([("a", 1)], "key string, v int")
    for how in ("left", "left_anti"):
        joined = join_unique_side(big, unique, "key", how)
        assert sorted(map(repr, joined.collect())) == sorted(map(repr, big.join(unique, "key", how).select(joined.columns).collect()))
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert "isnotnull(key" in plan and "Union" in plan
