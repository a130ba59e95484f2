"""Summary statistics that stay distributed at any table size.

* ``measure_summary``: count, mean, sample variance and NULL count of several
  measures in one aggregate (one pass, partial aggregation on every executor).
* ``exact_quantiles``: exact quantiles without gathering a column into one task
  or onto the driver.  Values are reduced to (value, multiplicity) pairs, the
  pairs are divided into value ranges, per-range totals give
  each bucket its rank offset, and a running count inside each bucket yields
  every value's exact rank.  The requested ranks are then picked in one
  aggregate.  Both the "linear" (interpolated) and "lower" (smallest value with
  at least p*n values at or below it) definitions are supported.
* ``describe_measures``: count, mean, std, min, quartiles and max per measure.
* ``missing_percent``: share of missing values in every column of a table.
* ``pearson_from_moments``: correlation from additive co-moment sums.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 256


def report_round(c: Column, scale: int | None = 2) -> Column:
    """Round half to even for reporting; ``scale=None`` leaves the value as is."""
    return c if scale is None else F.bround(c, scale)


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """Place the columns of several single-row results next to each other in one row.

    Each frame becomes a scalar subquery (Spark evaluates it once and merges
    subqueries over the same input), so no join is planned.  A frame with no
    row contributes NULLs.
    """
    spark = frames[0].sparkSession
    packed = [
        f.select(F.struct(*[F.col(f"`{c}`") for c in f.columns]).alias("_r")).scalar().alias(f"_p{i}")
        for i, f in enumerate(frames)
    ]
    row = spark.range(1).select(*packed)
    return row.select(*[F.col(f"_p{i}").getField(c).alias(c) for i, f in enumerate(frames) for c in f.columns])


def measure_summary(
    df: DataFrame, measures: list[str], count_name: str = "count_total", extra: list[Column] | None = None
) -> DataFrame:
    """One row: row count, then mean_x, variance_x (n-1) and numNulls_x per measure."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        aggs += [
            F.avg(m).cast("double").alias(f"mean_{m}"),
            F.var_samp(m).cast("double").alias(f"variance_{m}"),
            F.count_if(F.col(m).isNull()).cast("bigint").alias(f"numNulls_{m}"),
        ]
    return df.agg(*aggs, *(extra or []))


def _fraction(p: float) -> Fraction:
    return Fraction(str(p)).limit_denominator(10**9)


def cumulative_counts(
    values: DataFrame,
    value_col: str,
    group_cols: list[str],
    buckets: int = DEFAULT_BUCKETS,
    constant_groups: bool = False,
) -> DataFrame:
    """(group..., value, c, cum, total): ``cum`` counts rows with a value <= this one.

    ``values`` holds one row per input row (NULL values are ignored).  Work is
    spread over ``buckets`` value ranges per group, so no task holds more than
    about 1/buckets of a group's distinct values.
    """
    v = F.col(value_col)
    vc = (
        values.where(v.isNotNull() & ~_is_nan(values, value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Ranges of equal width on a logarithmic scale: the same ones whenever they are computed.
    scaled = F.signum(v) * F.log1p(F.abs(v))
    bounds = vc.groupBy(*group_cols).agg(F.struct(F.min(scaled).alias("low"), F.max(scaled).alias("high")).alias("_bounds"))
    if constant_groups:
        # A single group: its bounds arrive as a scalar subquery instead of a join.
        bucketed = vc.withColumn("_bounds", bounds.select("_bounds").scalar())
    else:
        bucketed = vc.join(bounds, group_cols)
    width = F.col("_bounds.high") - F.col("_bounds.low")
    place = F.floor((scaled - F.col("_bounds.low")) / width * buckets)
    infinite = F.lit(float("inf"))
    bucketed = bucketed.withColumn("_bucket", F.when((width > 0) & (width < infinite), place).otherwise(0)).drop("_bounds")
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum("c").alias("_bc"))
    by_group = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        F.coalesce(
            F.sum("_bc").over(by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_bc").over(by_group).alias("total"),
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.join(offsets, [*group_cols, "_bucket"])
        .withColumn("cum", F.col("_offset") + F.sum("c").over(within))
        .select(*group_cols, value_col, "c", "cum", "total")
    )


def _is_nan(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.isnan(F.col(col))
    return F.lit(False)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: list[float],
    names: list[str],
    group_cols: list[str] | None = None,
    interpolation: str = "linear",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, one column per probability.

    ``linear``: the value at zero-based position p*(n-1) of the sorted values,
    interpolating between neighbours.  ``lower``: the smallest value v with at
    least p*n values <= v (always an actual value).  Ranks are computed with
    integer arithmetic, so p*n is never rounded.  Groups without values are
    absent; callers left-join them.
    """
    keys = list(group_cols or [])
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    else:
        group_cols = keys
    ranked = cumulative_counts(
        df.select(*group_cols, value_col), value_col, group_cols, buckets, constant_groups=not keys
    )
    v = F.col(value_col).cast("double")
    cum, total = F.col("cum"), F.col("total")
    aggs = []
    for p, name in zip(probs, names):
        fr = _fraction(p)
        num, den = F.lit(fr.numerator).cast("bigint"), F.lit(fr.denominator).cast("bigint")
        if interpolation == "lower":
            aggs.append(F.min(F.when(cum * den >= num * total, v)).alias(name))
        elif interpolation == "linear":
            scaled = num * (total - 1)
            # floor(p * (n - 1)) in exact integer arithmetic
            lo_rank = ((scaled - F.pmod(scaled, den)) / den).cast("bigint")
            aggs += [
                F.min(F.when(cum > lo_rank, v)).alias(f"_{name}_lo"),
                F.min(F.when(cum > lo_rank + 1, v)).alias(f"_{name}_hi"),
                F.max(F.pmod(scaled, den) / den).alias(f"_{name}_frac"),
            ]
        else:
            raise ValueError(f"unknown interpolation {interpolation!r}")
    out = ranked.groupBy(*group_cols).agg(*aggs)
    if interpolation == "linear":
        cols = [*group_cols]
        for name in names:
            lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
            cols.append(
                F.when(frac == 0, lo).otherwise(lo + frac * (F.coalesce(hi, lo) - lo)).alias(name)
            )
        out = out.select(*cols)
    return out if keys else out.drop("_all")


def describe_measures(
    df: DataFrame,
    measures: list[str],
    quantiles: str = "exact",
    accuracy: int = 10000,
    scale: int | None = 2,
) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max for each measure, one row per measure.

    Moments come from one global aggregate, so every measure gets a row even on
    an empty input.  ``quantiles='exact'`` interpolates linearly between ranks;
    ``'approx'`` uses Spark's sketch with rank error about n/accuracy.
    Statistics other than count are rounded half to even to ``scale`` places.
    """
    moments = []
    for m in measures:
        c = F.col(m).cast("double")
        moments += [
            F.count(c).alias(f"{m}__count"),
            F.avg(c).alias(f"{m}__mean"),
            F.stddev_samp(c).alias(f"{m}__std"),
            F.min(c).alias(f"{m}__min"),
            F.max(c).alias(f"{m}__max"),
        ]
    stats = ["count", "mean", "std", "min", "max"]
    one_row = df.agg(*moments)
    stacked = one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        *[F.col(f"{m}__{s}").alias(s) for s in stats],
                    )
                    for m in measures
                ]
            )
        )
    )
    names = ["q25", "q50", "q75"]
    probs = [0.25, 0.5, 0.75]
    long = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
            )
        )
    )
    if quantiles == "exact":
        q = exact_quantiles(long, "value", probs, names, ["measure"], "linear")
    elif quantiles == "approx":
        q = long.where(F.col("value").isNotNull()).groupBy("measure").agg(
            F.percentile_approx("value", probs, accuracy).alias("_q")
        ).select("measure", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    else:
        raise ValueError(f"unknown quantile method {quantiles!r}")
    joined = stacked.join(q, "measure", "left")
    return joined.select(
        "measure",
        F.col("count").cast("bigint").alias("count"),
        *[report_round(F.col(s), scale).alias(s) for s in ["mean", "std", "min", "q25", "q50", "q75", "max"]],
    )


def missing_percent(df: DataFrame, table_name: str, scale: int | None = 2) -> DataFrame:
    """(table_name, column_name, percent_missing) for every column of ``df``.

    Missing means NULL, or NaN in a floating-point column.  One aggregate counts
    all columns; an empty table gives NULL percentages.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(field.name))
    counts = df.agg(*aggs)
    rows = F.col("__rows")
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(f.name).alias("column_name"),
                        report_round(
                            F.try_divide(F.col(f"`{f.name}`") * F.lit(100.0), rows), scale
                        ).alias("percent_missing"),
                    )
                    for f in df.schema.fields
                ]
            )
        )
    )


def pearson_from_moments(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
    x_constant: Column, y_constant: Column,
) -> Column:
    """Pearson correlation; NULL when n < 2 or either side is constant."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = cov / F.sqrt(vx * vy)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & ~x_constant & ~y_constant & (vx > 0) & (vy > 0), r)


__all__ = [
    "describe_measures",
    "exact_quantiles",
    "cumulative_counts",
    "measure_summary",
    "missing_percent",
    "pearson_from_moments",
    "report_round",
]
