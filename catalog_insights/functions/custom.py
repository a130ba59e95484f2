"""Caller-supplied per-value functions.

Built-in column functions should be preferred; when a caller's logic has no
built-in equivalent, ``apply_scalar`` runs it as an Arrow-batched Python UDF
(values move between the JVM and Python in columnar batches, not one by one).
A function marked ``vectorized=True`` receives and returns whole pandas Series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _ship_by_value(fn: Callable) -> None:
    """Send functions of this package to executors as code, so workers need no install."""
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def scalar_udf(fn: Callable, return_type: DataType | str, vectorized: bool = False):
    """A Spark UDF for ``fn``: Arrow-batched per value, or a pandas UDF when ``vectorized``."""
    _ship_by_value(fn)
    if vectorized:
        return F.pandas_udf(fn, returnType=return_type)
    return F.udf(fn, returnType=return_type, useArrow=True)


def apply_scalar(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: DataType | str,
    output: str | None = None,
    vectorized: bool = False,
) -> DataFrame:
    """Add ``output`` (default: ``<column>_value``) holding ``fn`` applied to each value."""
    udf = scalar_udf(fn, return_type, vectorized)
    return df.withColumn(output or f"{column}_value", udf(F.col(column)))


def word_count(text: str | None) -> int | None:
    """Number of blank-separated words in a text; NULL stays NULL."""
    if text is None:
        return None
    return len(text.split())


def apply_to(column: str | Column, fn: Callable, return_type: DataType | str) -> Column:
    """A column applying ``fn`` to ``column`` through an Arrow-batched UDF."""
    c = F.col(column) if isinstance(column, str) else column
    return scalar_udf(fn, return_type)(c)
