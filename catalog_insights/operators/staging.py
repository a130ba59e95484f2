"""Tables computed once and row numbers, for jobs that return to the same rows many times."""

from __future__ import annotations

import pathlib
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import catalog_insights
from catalog_insights.session import shared_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the numbers 0, 1, 2, ... in row order as long ``name``; only row counts pass through the driver."""
    part, place = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")
    placed = stored(stored(df).select("*", part, place))
    first, starts = 0, []
    for row in placed.groupBy("_part").count().orderBy("_part").collect():
        starts.append((row["_part"], first))
        first += row["count"]
    # One row for each partition.
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, "_part int, _first long"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "_part").withColumn(name, F.col("_first") + within).drop("_part", "_place", "_first")


_shipped: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` for a function of this package, whose code is sent to the executors once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = pathlib.Path(catalog_insights.__path__[0])
        archive = f"{tempfile.mkdtemp(prefix='catalog-insights-code-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)
