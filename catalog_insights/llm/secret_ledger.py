"""Secret scans that never read the same content twice.

Texts are addressed by their content (a *blob* is the SHA-256 of a text), so copies
and unchanged versions are one blob.  A ledger records which blobs were scanned with
which version of which rule, and what was found.  A scan reads only pairs that the
ledger lacks: new blobs with all rules, known blobs with new rule versions.
Findings are then joined back to every document that holds the blob.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Findings are the matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign", 1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, "[0-9a-f]{24,}"),
)
SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


def blob(text: Column | str) -> Column:
    """The address of a text's content; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of a rule's findings from left to right.

    The text between matches and the matches themselves alternate, so their lengths
    add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )
    none = F.lit(None).cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        found = F.when(F.length(part["secret"]) >= rule.least, F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.coalesce(found, F.array().cast(SPANS))).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), begin, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).when(text.isNull(), none).otherwise(F.array().cast(SPANS))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def scan(texts: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The entries that ``ledger`` lacks for column ``text``: one for each unseen blob and rule version.

    Blobs without findings get entries too, with no spans, so that they are not scanned again.
    """
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
    blobs = (
        texts.select(blob("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("blob").agg(F.any_value("text").alias("text"))
        .join(seen, "blob", "left")
    )

    def entry(rule: Rule) -> Column:
        key = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        new = F.col("seen").isNull() | ~F.array_contains("seen", key)
        return F.when(new, F.struct(key["kind"].alias("kind"), key["version"].alias("version"), spans(F.col("text"), rule).alias("spans")))

    return (
        blobs.select("blob", F.explode(F.array(*map(entry, rules))).alias("e"))
        .where("e is not null")
        .select("blob", "e.*")
    )


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, found`` for every row of ``docs``: the findings of its blob by these rule versions.

    ``found`` is an array of ``start, place, kind, end``, by start, then in the order of the rules.
    """
    place = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))))
    current = (
        ledger.where(F.size("spans") > 0)
        .withColumn("place", F.try_element_at(place, F.concat_ws(":", "kind", "version")))
        .where("place is not null")
        .select("blob", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("place"), F.col("kind"), s["end"].alias("end"))).alias("found"))
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    )
    return (
        docs.select("doc_id", blob("text").alias("blob"))
        .join(current, "blob", "left")
        .select("doc_id", F.coalesce("found", F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")).alias("found"))
    )
