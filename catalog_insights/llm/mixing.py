"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Each document is expected a number of times
that grows with its preference, so that its source meets the target.  It is first taken as many
whole times; the fraction left is its chance to be in a random sample of fixed size.  For
that, documents are ranked by their
random odds divided by the odds of their inclusion (Rosén, "On sampling with
probability proportional to size") and taken in this order while they fit the target.
A few more documents, of about the size of the gap that is left, then close it.

A source may hold a third of all documents, so no task sorts one: words are first
summed in ``BINS`` bins of the rank, and only the bin in which the target is met is
ordered.  What comes out is one row per source and preference, with the ranks taken.  Every
document can be decided from that where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.llm.workspace import cut_lineage

MAX_COPIES = 3
BINS = 4096
CLOSING = 3
SEED = 29
STEPS = 8
BROADCAST_ROWS = 100_000


def n_words(text: Column | str) -> Column:
    """The number of words, divided by spaces and ``\\t`` to ``\\r``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _chance() -> Column:
    """A random number above 0 and below 1, the same on every run, from a document's id and text."""
    hashed = F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.lit(SEED))
    return (F.shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share all
    words by weight.  None gets more than ``MAX_COPIES`` times its own; the others share the
    excess by weight.  Sources below one common level of words per unit of weight are
    thus full, and the level is found from running sums over them, smallest first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(in_order) - 1) % len(weights)]
    most = F.col("source_size") * float(MAX_COPIES)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    smaller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    others = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(smaller), F.lit(0.0))
    level = left / F.sum("weight").over(others)
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def _preference(given: Column | None) -> Column:
    """``given``, or the number of binary digits of the size, which prefers longer documents a little.

    Rounded to ``STEPS`` values between powers of two, so that a source has few of them; 1 where it is NULL or not positive.
    """
    chosen = F.length(F.bin(n_words("text"))) if given is None else given
    return F.coalesce(F.pow(F.lit(2.0), F.round(F.log2(chosen.cast("double")) * STEPS) / STEPS), F.lit(1.0))


def _rank() -> Column:
    """Random odds divided by inclusion odds, mapped from (0, infinity) to (0, 1)."""
    inclusion = F.greatest("inclusion", F.lit(1e-300))
    odds = F.col("chance") / (1 - F.col("chance")) * (1 - inclusion) / inclusion
    return odds / (1 + odds)


def _join_small(rows: DataFrame, small: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """A join that sends ``small`` to every task if it has at most ``BROADCAST_ROWS`` rows, so that no source is one task's."""
    return rows.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def expected_copies(sized: DataFrame) -> DataFrame:
    """``source, preference, source_size, target, whole, inclusion`` from ``source, size, preference`` rows.

    Documents are expected in proportion to their preference, at most ``MAX_COPIES`` times.  What
    the most preferred ones cannot take goes to the others of their source.
    """
    goals = targets(sized).withColumnRenamed("source", "of")
    alike = sized.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    source = Window.partitionBy("source")
    preferred = source.orderBy(F.desc("preference"))
    full = F.coalesce(F.sum("words").over(preferred.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("words") * F.col("preference")).over(preferred.rowsBetween(0, Window.unboundedFollowing))
    possible = F.col("level") * F.col("preference") <= MAX_COPIES
    most = F.when(F.col("source_size") > 0, float(MAX_COPIES)).otherwise(0.0)
    return (
        alike.join(goals, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("level", F.try_divide(F.col("target") - MAX_COPIES * full, others))
        .withColumn("level", F.max(F.when(possible, F.col("level"))).over(source))
        .withColumn("expected", F.least(most, F.coalesce(F.col("level") * F.col("preference"), most)))
        .withColumn("whole", F.floor("expected").cast("int"))
        .select(
            "source", "preference", "source_size", "target", "whole", (F.col("expected") - F.col("whole")).alias("inclusion"),
            (F.col("target") - F.sum(F.col("whole") * F.col("words")).over(source)).alias("rest"),
        )
    )


def plan(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """One row per source and preference: ``source, preference, source_size, target, whole, inclusion, last_rank, closing``."""
    sized = cut_lineage(docs.select("source", n_words("text").alias("size"), _chance().alias("chance"), _preference(preference).alias("preference")))
    goals = cut_lineage(expected_copies(sized))
    partial = goals.where("inclusion > 0").select(F.col("source").alias("of"), F.col("preference").alias("liked"), "inclusion", "rest")
    ranked = (
        _join_small(sized, partial, F.col("source").eqNullSafe(F.col("of")) & (F.col("preference") == F.col("liked")))
        .withColumn("rank", _rank())
        .withColumn("bin", F.floor(F.col("rank") * BINS))
        .select("source", "rest", "size", "rank", "bin")
    )
    so_far = Window.partitionBy("source").orderBy("bin")
    reached = (
        ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before <= rest and before + words > rest")
        .select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "before")
    )
    within = Window.partitionBy("source").orderBy("rank")
    last = (
        ranked.join(reached, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("words", F.col("before") + F.sum("size").over(within))
        .groupBy("of")
        .agg(
            F.max(F.when(F.col("words") <= F.col("rest"), F.struct("words", "rank"))).alias("taken"),
            F.first(F.struct(F.col("before").alias("words"), (F.col("last_bin") / BINS).alias("rank"))).alias("none"),
        )
        .select("of", F.coalesce("taken", "none").alias("taken"))
        .select("of", F.col("taken.words"), F.col("taken.rank").alias("last_rank"))
    )
    last = cut_lineage(last)
    rests = partial.select(F.col("of").alias("source"), "rest").distinct()
    ranks = last.join(rests, F.col("of").eqNullSafe(F.col("source"))).select(
        "of", "last_rank", (F.col("rest") - F.col("words")).alias("gap"), F.expr("array(-1d)").alias("closing")
    )
    for _ in range(CLOSING):
        off = F.abs(F.col("size") - F.col("gap"))
        fitting = (
            _join_small(ranked, ranks, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("rank") > F.col("last_rank")) & (off < F.col("gap")) & ~F.array_contains("closing", F.col("rank")))
            .groupBy("source").agg(F.min_by(F.struct("rank", "size"), F.struct(off, "rank")).alias("next"))
        )
        ranks = cut_lineage(
            ranks.join(fitting, F.col("of").eqNullSafe(F.col("source")), "left").select(
                "of", "last_rank", (F.col("gap") - F.coalesce("next.size", F.lit(0))).alias("gap"),
                F.array_append("closing", F.coalesce("next.rank", F.lit(-1.0))).alias("closing"),
            )
        )
    return goals.join(ranks, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "preference", "source_size", "target", "whole", "inclusion",
        F.when(F.col("inclusion") > 0, F.coalesce("last_rank", F.lit(1.0))).otherwise(-1.0).alias("last_rank"),
        F.coalesce("closing", F.expr("array(-1d)")).alias("closing"),
    )


def copies(docs: DataFrame, preference: Column | None = None) -> DataFrame:
    """``doc, copies, size, source_size, target`` for every row of ``docs``, which needs ``doc_id, text, source``.

    ``doc`` holds the row itself.  ``copies`` is how often the mix takes the document, at most
    ``MAX_COPIES`` times, and on average in proportion to ``preference``, a positive number from columns of ``docs``
    (see ``_preference`` for the default).  A source misses its target by less than the size of one document.
    Documents without words count nothing; rows equal in id and text are taken alike.
    """
    goals = cut_lineage(plan(docs, preference)).withColumnsRenamed({"source": "of", "preference": "liked"})
    rows = docs.select(
        F.struct("*").alias("doc"), "source", n_words("text").alias("size"), _chance().alias("chance"), _preference(preference).alias("preference")
    )
    rank = _rank()
    sampled = (F.col("inclusion") > 0) & ((rank <= F.col("last_rank")) | F.array_contains("closing", rank))
    return _join_small(rows, goals, F.col("source").eqNullSafe(F.col("of")) & (F.col("preference") == F.col("liked"))).select(
        "doc", (F.col("whole") + sampled.cast("int")).alias("copies"), "size", "source_size", "target"
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    return copies(docs).select("doc", F.explode(F.expr("array_repeat(0, copies)"))).select("doc.*")
