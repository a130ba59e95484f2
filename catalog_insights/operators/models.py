"""Rating regression: a seeded split, regression trees, a depth sweep and a baseline.

Examples carry ``features`` as array<double>; ``as_vectors`` turns them into ML
vectors.  The split is a hash of the example key and a seed, so it is
repeatable, independent of partitioning, and needs no sort or shuffle.
Trees are ``pyspark.ml.regression.DecisionTreeRegressor``; errors are
computed lazily as one aggregate over the scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_insights.operators.stats import side_by_side

SPLIT_SEED = 20240607
TREE_SEED = 42
VALIDATION_SHARE = 0.25
DEPTHS = (5, 7, 9, 12)
LABEL = "overall"
# Candidate thresholds per feature.  Twice Spark's default keeps the binned,
# distributed split search while staying close to exhaustive splits.
MAX_BINS = 64


def as_vectors(examples: DataFrame) -> DataFrame:
    """The examples with ``features`` turned from array<double> into an ML vector."""
    return examples.withColumn("features", array_to_vector("features"))


def split_side(key: str = "example_id", seed: int = SPLIT_SEED, validation_share: float = VALIDATION_SHARE):
    """'validation' for about ``validation_share`` of keys, else 'fit'; fixed by key and seed."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(validation_share * 1_000_000)), F.lit("validation")).otherwise(F.lit("fit"))


def rating_split(train: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(example_id, side): each training example assigned to 'fit' or 'validation'."""
    return train.select("example_id", split_side("example_id", seed).alias("side"))


def fit_tree(train: DataFrame, depth: int, seed: int = TREE_SEED) -> DecisionTreeRegressionModel:
    """A regression tree of maximum ``depth`` fitted on every row of ``train``."""
    tree = DecisionTreeRegressor(
        featuresCol="features", labelCol=LABEL, maxDepth=depth, maxBins=MAX_BINS, seed=seed
    )
    return tree.fit(as_vectors(train))


def predict(model: DecisionTreeRegressionModel, examples: DataFrame) -> DataFrame:
    """The examples with the model's ``prediction`` column added."""
    return model.transform(as_vectors(examples))


def rmse(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: scored rows and the root mean squared error."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def rating_predictions(train: DataFrame, test: DataFrame, depth: int = 5) -> DataFrame:
    """(example_id, overall, prediction) for every test example from a tree fitted on all training rows."""
    model = fit_tree(train, depth)
    return predict(model, test).select("example_id", LABEL, "prediction")


def rating_model(train: DataFrame, test: DataFrame, depth: int = 5) -> DataFrame:
    """One row: test_rows and test_rmse of a tree of ``depth`` fitted on all training rows."""
    scored = rating_predictions(train, test, depth)
    return rmse(scored).select(F.col("rows").alias("test_rows"), F.col("rmse").alias("test_rmse"))


def rating_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test error of predicting the mean training rating for every example."""
    stats = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg(LABEL).alias("train_mean"))
    # The training mean reaches the test rows as a scalar subquery, evaluated once.
    err = stats.select("train_mean").scalar() - F.col(LABEL)
    test_stats = test.agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("baseline_rmse")
    )
    return side_by_side([stats, test_stats]).select(
        F.col("train_rows").cast("bigint"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        "train_mean",
        "baseline_rmse",
    )


@dataclass
class DepthSweep:
    validation_rmse: dict[int, float]
    best_depth: int
    test_rmse: float


def rating_model_tuning(
    train: DataFrame, test: DataFrame, depths=DEPTHS, seed: int = SPLIT_SEED
) -> DepthSweep:
    """Validation error per depth on one shared split, then the best depth scored on test.

    The best depth (ties to the smaller) is refitted on all training rows; test
    rows are read only for the final score.
    """
    sided = train.withColumn("_side", split_side("example_id", seed))
    fit_part = sided.where(F.col("_side") == "fit").drop("_side").persist(StorageLevel.MEMORY_AND_DISK)
    valid_part = sided.where(F.col("_side") == "validation").drop("_side").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = {}
        for depth in depths:
            model = fit_tree(fit_part, depth)
            scores[depth] = rmse(predict(model, valid_part)).first()["rmse"]
    finally:
        fit_part.unpersist()
        valid_part.unpersist()
    best = min(sorted(scores), key=lambda d: (float("inf") if scores[d] is None else scores[d], d))
    test_score = rmse(predict(fit_tree(train, best), test)).first()["rmse"]
    return DepthSweep(scores, best, test_score)


def tuning_record(spark, sweep: DepthSweep, depths=DEPTHS) -> DataFrame:
    """The depth sweep as a one-row result record."""
    row = [sweep.validation_rmse.get(d) for d in depths] + [sweep.best_depth, sweep.test_rmse]
    schema = ", ".join([f"valid_rmse_depth_{d} double" for d in depths] + ["best_depth int", "test_rmse double"])
    return spark.createDataFrame([tuple(row)], schema)
