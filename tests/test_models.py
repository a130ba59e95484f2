"""Rating split and regression trees: invariants instead of fixed values."""

import pytest
from pyspark.sql import functions as F

from catalog_insights.operators import models
from catalog_insights.sources import tables


@pytest.fixture(scope="module")
def examples(spark, sf001_dir):
    return tables.rating_examples(spark, sf001_dir, "rating_train"), tables.rating_examples(spark, sf001_dir, "rating_test")


def test_split_is_disjoint_covering_and_repeatable(examples):
    train, _ = examples
    first = {r["example_id"]: r["side"] for r in models.rating_split(train).collect()}
    again = {r["example_id"]: r["side"] for r in models.rating_split(train.repartition(7)).collect()}
    assert first == again
    assert len(first) == train.count()
    share = sum(1 for s in first.values() if s == "validation") / len(first)
    n = len(first)
    assert abs(share - 0.25) <= max(0.01, 3 * (0.1875 / n) ** 0.5)


def test_tree_predictions_are_leaf_means(examples):
    train, test = examples
    scored = models.rating_predictions(train, test)
    preds = [r["prediction"] for r in scored.collect()]
    assert len(preds) == test.count()
    assert len(set(preds)) <= 32
    assert all(1.0 <= p <= 5.0 for p in preds)
    by_features = scored.join(test.select("example_id", "features"), "example_id").groupBy(
        F.col("features").cast("string")).agg(F.countDistinct("prediction").alias("k"))
    assert by_features.where("k > 1").count() == 0


def test_tree_beats_constant(examples):
    train, test = examples
    model = models.rating_model(train, test).first()
    baseline = models.rating_baseline(train, test).first()
    assert model["test_rows"] == baseline["test_rows"] == test.count()
    assert model["test_rmse"] < baseline["baseline_rmse"]


def test_tuning_picks_lowest_validation_error_and_reads_test_only_at_the_end(examples):
    train, test = examples
    sweep = models.rating_model_tuning(train, test)
    best = min(sweep.validation_rmse.values())
    assert sweep.validation_rmse[sweep.best_depth] == best
    assert sweep.best_depth == min(d for d, v in sweep.validation_rmse.items() if v == best)
    shifted = test.withColumn("overall", F.col("overall") + 1.0)
    other = models.rating_model_tuning(train, shifted)
    assert other.validation_rmse == sweep.validation_rmse and other.best_depth == sweep.best_depth
    assert other.test_rmse != sweep.test_rmse
