"""A membership test of fixed size for sets of any size.

Tasks often need to know whether a value may occur in another table, before
they shuffle anything.  Broadcasting that table's values is only safe when
their number is bounded.  ``occupied`` marks ``CELLS`` cells instead, by hash:
one bit each, 4 MB in all, however many values there are.  A value whose cell
is free is surely absent; the others go on to an exact join.  With more values
the test lets more rows through and never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 25
_PER_ROW = 1 << 15


def cell_of(value: Column) -> Column:
    """The cell of a long that is a hash already."""
    return F.pmod(value, F.lit(CELLS))


def occupied_rows(values: DataFrame, hashed: str) -> DataFrame:
    """The cells that the longs of column ``hashed`` fall into: ``part, bits``, at most ``CELLS / 32768`` rows."""
    cell = cell_of(F.col(hashed))
    return (
        values.where(F.col(hashed).isNotNull())
        .select((cell / _PER_ROW).cast("int").alias("part"), (cell % _PER_ROW).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def maybe_in(df: DataFrame, hashed: str, occupied: DataFrame) -> DataFrame:
    """The rows of ``df`` whose long ``hashed`` falls into a taken cell; ``occupied`` comes from ``occupied_rows``."""
    cell = cell_of(F.col(hashed))
    byte = F.conv(F.hex(F.substring("bits", ((cell % _PER_ROW) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    taken = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (cell % 8).cast("int") + 1)) != 0
    return df.join(F.broadcast(occupied), (cell / _PER_ROW).cast("int") == F.col("part")).where(taken).drop("part", "bits")


def occupied(values: DataFrame, hashed: str) -> np.ndarray:
    """The same cells for Python tasks, packed into bits."""
    out = np.zeros(CELLS // 8, np.uint8)
    for row in occupied_rows(values, hashed).collect():
        at = row["part"] * _PER_ROW // 8
        out[at : at + _PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether its cell is taken."""
    cell = (hashes.view(np.uint64) & np.uint64(CELLS - 1)).view(np.int64)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
