"""Recommendations and the rating model built from raw tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from catalog_insights.operators import models
from catalog_insights.plans import jobs
from catalog_insights.sources import tables


def rmse(scored, prediction):
    return scored.agg(F.sqrt(F.avg((F.col(prediction) - F.col("rating")) ** 2))).first()[0]


@pytest.fixture(scope="module")
def tastes(spark):
    """Made-up ratings: two kinds of reviewers like opposite halves of the products; one product is rated by all."""
    rng = random.Random(1)
    rows = [(f"r{u}", f"p{i}", 4.0 + (1 if (u + i) % 2 else -2) + rng.choice([0, 0.5])) for u in range(120) for i in rng.sample(range(1, 60), 25)]
    return spark.createDataFrame(rows + [(f"r{u}", "p0", 3.0) for u in range(120)], "reviewerID string, asin string, rating double").cache()


@pytest.mark.parametrize("folder", ["sf001_dir", "odd_dir"])
def test_rating_model_from_reviews(spark, request, scratch_dir, folder):
    tables_dir = request.getfixturevalue(folder)
    out = os.path.join(scratch_dir, "model")
    scored = jobs.rating_model_from_reviews(spark, tables_dir, out).cache()
    rated = tables.reviews(spark, tables_dir).where("overall is not null and not isnan(overall)").distinct()
    expected = rated.join(tables.products(spark, tables_dir, ["asin"]), "asin", "left_semi").count()
    assert scored.count() == expected == spark.read.parquet(f"{out}/examples").count()
    assert scored.where("size(features) != 6 or exists(features, x -> x is null or isnan(x))").isEmpty()
    train = scored.where("side = 'train'")
    leaves = train.groupBy("prediction").agg(F.avg("overall").alias("mean"))
    assert leaves.count() <= 32 and leaves.where("abs(prediction - mean) > 1e-9").isEmpty()
    saved = spark.read.json(f"{out}/rating_model_from_reviews").first()["test_rmse"]
    assert abs(saved - models.rmse(scored.where("side = 'test'")).first()["rmse"]) < 1e-9
    share = 1 - train.count() / expected
    assert abs(share - 0.25) <= max(0.01, 3 * (0.1875 / expected) ** 0.5)
