"""Partition sizing stays within sensible bounds at any input size."""

from catalog_insights.session import sizing_conf


def test_sizing_scales_with_input_and_cores():
    small = sizing_conf(50 * 2**20, 8)
    assert small["spark.sql.shuffle.partitions"] == "8"
    large = sizing_conf(100 * 2**40, 8000)
    partitions = int(large["spark.sql.shuffle.partitions"])
    assert partitions % 8000 == 0 and partitions >= 8000
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 2**30
    huge = sizing_conf(10 * 2**50, 1000)
    assert int(huge["spark.sql.shuffle.partitions"]) * 2**28 >= 2**50  # partitions keep their size
