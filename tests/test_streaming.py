"""Streaming jobs equal their batch counterparts, and survive a stop and restart."""

import datetime as dt
import os

import pytest

from catalog_insights.operators import features, reviewers
from catalog_insights.sources.tables import distinct_products
from catalog_insights.streaming import reviews as streams
from fixtures import EDGE_REVIEWS, products_df, reviews_df


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if x is None else str(x) for x in r))


def review_batches():
    # Made-up review rows: the edge rows plus a repeat and a row arriving 30 months late.
    late = ("u1", "B", 2.0, "[1, 1]", None, 4.0, None, 1230768000.0 - 86400 * 900, "07 1, 2006")
    more = [r[:7] + (1230768000.0 + 86400 * i,) + r[8:] for i, r in enumerate(EDGE_REVIEWS)]
    return [more[:3], more[3:5], more[5:] + [more[0]], [late, (None, None, None, None, None, float("nan"), None,
                                                              float("nan"), None)]]


def write_batch(spark, source, rows):
    reviews_df(spark, rows).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture()
def paths(scratch_dir):
    return streams.StreamPaths(os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out"),
                               os.path.join(scratch_dir, "chk"))


def test_profiles_restart_neither_loses_nor_doubles(spark, paths):
    batches = review_batches()
    for rows in batches[:2]:
        write_batch(spark, paths.source, rows)
    streams.start_reviewer_profiles(spark, paths, files_per_batch=1).awaitTermination()
    for rows in batches[2:]:
        write_batch(spark, paths.source, rows)
    # Restart from the checkpoint: only the two new files are read.
    streams.start_reviewer_profiles(spark, paths, files_per_batch=1).awaitTermination()
    streamed = streams.reviewer_profiles_result(spark, paths.output)
    everything = reviews_df(spark, [r for b in batches for r in b])
    assert rows_of(streamed, "reviewerID") == rows_of(reviewers.reviewer_profiles(everything), "reviewerID")


def test_daily_counts_include_late_rows(spark, paths):
    batches = review_batches()
    for rows in batches:
        write_batch(spark, paths.source, rows)
    streams.start_daily_review_counts(spark, paths, files_per_batch=1).awaitTermination()
    got = {r["review_date"].isoformat(): (r["reviews"], r["rated_reviews"]) for r in
           streams.daily_review_counts_result(spark, paths.output).collect()}
    late_day = (dt.date(2009, 1, 1) - dt.timedelta(days=900)).isoformat()
    assert got[late_day] == (1, 1)
    assert got["2009-01-01"] == (2, 2)
    assert sum(v[0] for v in got.values()) == 9


def test_product_ratings_and_quarantine(spark, paths, scratch_dir):
    batches = review_batches()
    for rows in batches:
        write_batch(spark, paths.source, rows)
    products = distinct_products(products_df(spark))
    streams.start_product_ratings(spark, paths, products, files_per_batch=1).awaitTermination()
    streamed = streams.product_ratings_result(spark, paths.output)
    everything = reviews_df(spark, [r for b in batches for r in b])
    batch = features.product_ratings(everything, products).where("meanRating IS NOT NULL OR countRating IS NOT NULL")
    assert rows_of(streamed, "asin") == rows_of(batch, "asin")

    routed = streams.StreamPaths(paths.source, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "chk2"))
    quarantine = os.path.join(scratch_dir, "held")
    streams.start_orphan_quarantine(spark, routed, quarantine, products, files_per_batch=1).awaitTermination()
    held = sorted(((r["asin"], r["reason"]) for r in streams.appended_rows(spark, quarantine).collect()),
                  key=lambda x: (x[0] is not None, x))
    assert held == [(None, "null_asin"), ("Z", "unknown_asin")]
    # ten rows arrive; the unknown key and the NULL key are held back
    assert streams.appended_rows(spark, routed.output).count() == 10 - 2


@pytest.mark.parametrize("threshold, join", [("4k", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_rows_are_not_shuffled_to_find_a_few_unknown_keys(spark, paths, scratch_dir, monkeypatch, threshold, join):
    known = [f"K{i:05}" for i in range(3000)]
    # Made-up rows: "Z" holds a large share of them, and its copies are equal.
    write_batch(spark, paths.source, [("r", a, None, None, None, 5.0, None, 0.0, None) for a in [*known, *["Z"] * 900, None, None, ""]])
    plans, write = [], streams._write_batch

    def recorded(df, path, batch_id):
        plans.append(df._jdf.queryExecution().sparkPlan().toString().split("InMemoryRelation")[0])
        write(df, path, batch_id)

    monkeypatch.setattr(streams, "_write_batch", recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        products = spark.createDataFrame([(a,) for a in known], "asin string")
        held = os.path.join(scratch_dir, "held")
        streams.start_orphan_quarantine(spark, paths, held, products).awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2 and all(join in p for p in plans)
    assert sorted(r["asin"] for r in streams.appended_rows(spark, paths.output).collect()) == known
    reasons = streams.appended_rows(spark, held).groupBy("asin", "reason").count().collect()
    assert {tuple(r) for r in reasons} == {("Z", "unknown_asin", 900), ("", "unknown_asin", 1), (None, "null_asin", 2)}


def test_checkpoint_under_shared_folder(spark):
    from catalog_insights.session import checkpoint_root

    paths = streams.StreamPaths.in_checkpoint_root(spark, "profiles", "/in", "/out")
    assert paths.checkpoint.startswith(checkpoint_root(spark).rstrip("/")) and paths.checkpoint.endswith("/streams/profiles")


def test_compacted_snapshot_reads_the_same(spark, paths, scratch_dir):
    batches = review_batches()
    for rows in batches[:2]:
        write_batch(spark, paths.source, rows)
    streams.start_reviewer_profiles(spark, paths, files_per_batch=1).awaitTermination()
    snapshot = streams.compact_changes(spark, paths.output, ["reviewerID"], os.path.join(scratch_dir, "snap"))
    for rows in batches[2:]:
        write_batch(spark, paths.source, rows)
    streams.start_reviewer_profiles(spark, paths, files_per_batch=1).awaitTermination()
    full = streams.latest_rows(spark, paths.output, ["reviewerID"])
    from_snapshot = streams.latest_rows(spark, paths.output, ["reviewerID"], snapshot=snapshot)
    assert rows_of(full, "reviewerID") == rows_of(from_snapshot, "reviewerID")


def test_streams_know_products_delivered_since_the_last_start(spark, scratch_dir):
    catalogue = os.path.join(scratch_dir, "products")
    row = lambda asin: ("r", asin, None, None, None, 5.0, None, 0.0, None)
    for start, delivered in enumerate([["A", "B"], ["C", "D"]]):
        spark.createDataFrame([(a,) for a in delivered], "asin string").write.mode("append").parquet(catalogue)
        at = streams.StreamPaths(*(os.path.join(scratch_dir, f"{part}{start}") for part in ("src", "out", "chk")))
        write_batch(spark, at.source, [row(a) for a in "ABCDE"])
        products = spark.read.parquet(catalogue)
        streams.start_orphan_quarantine(spark, at, f"{at.output}-held", products).awaitTermination()
        known = ["A", "B", "C", "D"][: 2 * start + 2]
        assert sorted(r["asin"] for r in streams.appended_rows(spark, at.output).collect()) == known
        rated = streams.StreamPaths(at.source, f"{at.output}-rated", f"{at.checkpoint}-rated")
        streams.start_product_ratings(spark, rated, products).awaitTermination()
        assert sorted(r["asin"] for r in streams.product_ratings_result(spark, rated.output).collect()) == known
