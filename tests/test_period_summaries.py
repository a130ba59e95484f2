"""Stored daily summaries merge to what all reviews give, however these were delivered."""

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_insights.operators import period_summaries
from catalog_insights.sources import tables


def exact(reviews):
    groups = defaultdict(list)
    rows = reviews.where("unixReviewTime is not null and not isnan(unixReviewTime)").select(
        F.date_format(F.to_date(F.timestamp_seconds("unixReviewTime")), "yyyy-MM").alias("month"), "overall", "reviewerID", F.length("reviewText").alias("length")
    )
    for r in rows.collect():
        for period in (r["month"], r["month"][:4], "all"):
            groups[period].append(r)
    return groups


def check(found, groups):
    assert {r["period"] for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        own = groups[r["period"]]
        ratings = [x["overall"] for x in own if x["overall"] is not None and x["overall"] == x["overall"]]
        assert r["reviews"] == len(own)
        assert r["mean_rating"] == (pytest.approx(statistics.mean(ratings)) if ratings else None)
        assert r["std_rating"] == (pytest.approx(statistics.stdev(ratings), abs=1e-6) if len(ratings) > 1 else None)
        people = len({x["reviewerID"] for x in own} - {None})
        assert abs(r["reviewers_approx"] - people) <= max(1, 0.05 * people)
        lengths, middle = sorted(x["length"] for x in own if x["length"] is not None), r["median_length_approx"]
        if not lengths:
            assert middle is None
            continue
        n, allowed = len(lengths), max(1, 0.02 * len(lengths))
        ranks = [i for i, x in enumerate(lengths, 1) if x == middle]
        assert ranks and ranks[0] - allowed <= n / 2 <= ranks[-1] + allowed


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_deliveries_add_up(spark, request, scratch_dir, folder):
    reviews, stored = tables.reviews(spark, request.getfixturevalue(folder)), os.path.join(scratch_dir, "days")
    part = F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(3))
    period_summaries.add_delivery(reviews.where(part == 0), stored, "first")
    before = exact(reviews.where(part == 0))
    check(period_summaries.period_summaries(spark, stored).collect(), before)
    period_summaries.add_delivery(reviews.where(part != 0), stored, "second")
    check(period_summaries.period_summaries(spark, stored).collect(), exact(reviews))
    with pytest.raises(Exception, match="already exists"):
        period_summaries.add_delivery(reviews, stored, "second")


def test_no_reviews_give_no_periods(spark, sf001_dir, scratch_dir):
    period_summaries.add_delivery(tables.reviews(spark, sf001_dir).limit(0), f"{scratch_dir}/days", "empty")
    assert period_summaries.period_summaries(spark, f"{scratch_dir}/days").count() == 0
