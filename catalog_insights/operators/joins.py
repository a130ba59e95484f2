"""Joins of a large, skewed table against a table with one row per key.

Review and related-list rows concentrate on a few popular products: one key
may hold a third of all rows.  A plain shuffle join sends every row of such a
key to one task.  ``join_unique_side`` salts the join instead:

* ``hot_key_salts`` finds the keys holding at least ``share`` of the rows, and
  their row counts, in one pass with a frequent-items sketch (at most about
  ``1 / share`` keys, so the result is bounded whatever the table size), and
  gives each ``share * shuffle partitions`` salts, so each salted piece is
  about as large as an average partition at any data or cluster size.
* Rows of a hot key get a salt from 0 to ``salts - 1``: a hash of the row's
  identity (``spread``), such as its file and position for a table read
  from files (``file_row_identity``), or its source and list position for a
  related-list element.
  The salt is deterministic, so a task re-run after an executor loss sends
  every row to the same place, and identical copies of one row still spread
  because their identities differ.  All other rows get salt 0.
* The unique side repeats each hot key's row once per salt (at most one
  row per salt, so bounded by the shuffle partitions times the number of
  hot keys) and keeps salt 0 for the rest.
* One shuffle join on (key, salt) then spreads each hot key over its salts.  The large side is scanned once, and every large-side row still
  meets exactly the one matching row, so the result equals a plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01
DEFAULT_SALTS = 32


def _top_keys(df: DataFrame, key: str, share: float) -> tuple[int, list[tuple]]:
    """Row count and (key, estimated rows) of the most frequent non-NULL keys, in one pass.

    Uses Spark's ``approx_top_k`` frequent-items sketch: every task keeps a
    fixed number of counters, so memory and the result sent to the driver stay
    bounded (about ``1 / share`` keys) however large the table.
    """
    k = int(1 / share) + 1
    tracked = max(10 * k, 1000)
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("_top"),
    ).first()
    total = row["_n"] or 0
    top = [(item["item"], item["count"]) for item in (row["_top"] or []) if item["item"] is not None]
    return total, top


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-NULL keys holding at least ``share`` of the rows (by the sketch's estimate)."""
    total, top = _top_keys(df, key, share)
    return sorted(k for k, n in top if total and n >= share * total)


def hot_key_salts(
    df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE, partitions: int | None = None
) -> dict:
    """Salt count for each hot key: its share of the rows times the shuffle partitions.

    One pass estimates the row count of the most frequent keys.  Keys that
    would get a single salt are left out (they are not hot at this partition
    count).
    """
    total, top = _top_keys(df, key, share)
    if not total:
        return {}
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = {}
    for k, n in top:
        if n >= share * total:
            count = min(partitions, -(-n * partitions // total))
            if count > 1:
                salts[k] = int(count)
    return salts


def file_row_identity() -> list[Column]:
    """Identity of a row read from files: its file and its position in that file.

    Valid for DataFrames that come straight from a file scan (after selects and
    filters); it tells apart even identical copies of one row.
    """
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def row_identity(df: DataFrame) -> list[Column]:
    """Identity of a row from its values: all columns (identical copies share it)."""
    return [F.col(f"`{c}`") for c in df.columns]


def join_unique_side(
    big: DataFrame,
    unique: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | dict | None = None,
    unique_key: str | None = None,
    salts: int = DEFAULT_SALTS,
    spread: list[Column] | None = None,
) -> DataFrame:
    """Join ``big`` to ``unique`` (at most one row per key), spreading hot keys over several tasks.

    ``how`` is one of inner, left, left_semi, left_anti.  ``hot`` maps each hot
    key of ``big`` to its number of salts (see ``hot_key_salts``), or lists hot
    keys that all get ``salts``; with none, this is a plain join.  ``spread``
    identifies each row of ``big`` (default: ``row_identity``).
    """
    if how not in {"inner", "left", "left_outer", "left_semi", "left_anti"}:
        raise ValueError(f"unsupported join type {how!r}")
    if unique_key and unique_key != key:
        unique = unique.withColumnRenamed(unique_key, key)
    keyless, big = big.where(F.col(key).isNull()), big.where(F.col(key).isNotNull())
    joined = _join_keyed(big, unique, key, how, hot, salts, spread)
    # A NULL key matches nothing, so its rows skip the join, where they would all meet in one task.
    return joined if how in {"inner", "left_semi"} else joined.unionByName(keyless, allowMissingColumns=True)


def _join_keyed(
    big: DataFrame, unique: DataFrame, key: str, how: str, hot: list | dict | None, salts: int, spread: list[Column] | None
) -> DataFrame:
    if not hot:
        return big.join(unique, key, how)
    per_key = hot if isinstance(hot, dict) else {k: salts for k in hot}
    identity = spread if spread is not None else row_identity(big)
    # Salt count of the row's key: a literal map of at most a few hundred hot keys.
    count_of = F.create_map(*[x for k, n in per_key.items() for x in (F.lit(k), F.lit(int(n)))])[F.col(key)]
    salted_big = big.withColumn(
        "_salt",
        F.coalesce(F.pmod(F.xxhash64(*identity), count_of), F.lit(0)).cast("int"),
    )
    salted_unique = unique.withColumn(
        "_salt",
        F.explode(F.coalesce(F.sequence(F.lit(0), count_of - 1), F.array(F.lit(0)))),
    )
    return salted_big.join(salted_unique, [key, "_salt"], how).drop("_salt")
