"""Physical plans stay JVM-side and never pair every row with every row."""

import pytest

from catalog_insights.__main__ import available_jobs

JOBS = available_jobs()
PYTHON_ALLOWED = {"custom_scalar_apply"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001_dir, name):
    plan = physical_plan(JOBS[name](spark, sf001_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_prune_columns(spark, sf001_dir):
    plan = physical_plan(JOBS["product_ratings"](spark, sf001_dir))
    assert "ReadSchema: struct<asin:string,overall:double>" in plan or "struct<asin:string,overall:double>" in plan
    assert "reviewText" not in plan and "description" not in plan


def test_filters_reach_the_scan(spark, sf001_dir):
    from catalog_insights.plans import products as product_jobs

    plan = physical_plan(product_jobs.product_ratings(spark, sf001_dir))
    assert "PushedFilters: [IsNotNull(asin)]" in plan
