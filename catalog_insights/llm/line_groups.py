"""Removing lines that nearly repeat.

Lines are compared without case, digits and punctuation, and nearly repeat each other if their
edit distance is at most ``MAX_EDITS`` of the longer one's length.  Edits leave pieces of a line
as they were, so lines that share a piece are candidates, and the exact edit distance decides.

Lines of up to ``SHORT`` characters have a piece of ``SHORT_PIECE`` characters at every place, longer
ones a piece of ``PIECE`` characters at every word.  Of more than ``SAMPLES`` pieces, those with the
smallest hashes are taken (MinHash), so similar lines mostly take the same ones.  Lines with replaced words practically always meet that way.
Only edits spread so evenly that they hit nearly every piece can keep two lines apart.

Of every group that similar lines connect, the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.components import similarity_groups
from catalog_insights.llm.shingle_join import row_key
from catalog_insights.llm.workspace import cut_lineage

MIN_WORDS = 4
MAX_EDITS = 0.15
SHORT = 80
SHORT_PIECE = 8
PIECE = 12
SAMPLES = 32
_IGNORED = "0123456789.,;:!?\"'()[]{}<>|/\\#*$%&@^~=+_-`"


def _lines(docs: DataFrame) -> DataFrame:
    """``row_key, doc_id, line_no, line, node`` for every line; ``line`` is normalised and ``node`` its hash."""
    found = docs.select(row_key().alias("row_key"), "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    found = found.withColumn("line", F.translate(F.lower("line"), _IGNORED, ""))
    return found.withColumn("node", F.xxhash64("line"))


def _most_edits(a: Column, b: Column) -> Column:
    """How many edits lines of these lengths may differ in."""
    return F.floor(F.greatest(a, b) * MAX_EDITS).cast("int")


def _sampled(pattern: str) -> Column:
    """The smallest hashes of what ``pattern`` finds in ``line``, at most ``SAMPLES``."""
    found = F.regexp_extract_all("line", F.lit(pattern), F.lit(1))
    return F.slice(F.sort_array(F.array_distinct(F.transform(found, lambda piece: F.xxhash64(piece)))), 1, SAMPLES)


def _tokens() -> Column:
    """The sampled pieces of ``line``; lines a little under ``SHORT`` have those of longer ones too, as they may be similar to some."""
    every = _sampled(f"(?s)(?=(.{{{SHORT_PIECE}}}))")
    at_words = _sampled(f"(?s)(?<!\\S)(?=(\\S.{{{PIECE - 1}}}))")
    return (
        F.when(F.length("line") > SHORT, at_words)
        .when(F.length("line") < int(SHORT * (1 - MAX_EDITS)), every)
        .otherwise(F.concat(every, at_words))
    )


def _postings(distinct: DataFrame) -> DataFrame:
    """``token, item, times, weight`` for the sampled pieces that several lines have."""
    tokens = distinct.select("node", F.length("line").alias("size"), F.explode(_tokens()).alias("token"))
    holders = F.expr("count(*) over (partition by token)")
    return tokens.withColumn("holders", holders).where("holders > 1").select("token", F.struct("node", "size").alias("item"), F.lit(1).alias("times"), F.lit(0).alias("weight"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_key, line_no, kept_doc, kept_line`` for every line that nearly repeats one that stays.

    Lines of fewer than ``MIN_WORDS`` words always stay.  Within a group, the line of the smallest
    ``doc_id`` stays (then by hash of the row and line number).  Rows that are equal in id and text
    count as one document, so their lines stay or go alike.
    """
    lines = _lines(docs).where(F.regexp_count("line", F.lit(r"\S+")) >= MIN_WORDS)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "line_no")
    distinct = cut_lineage(lines.groupBy("node").agg(F.any_value("line").alias("line"), F.min(place).alias("first")))
    postings = cut_lineage(_postings(distinct))

    def needed(a: Column, b: Column) -> Column:
        return F.when(F.abs(a["size"] - b["size"]) <= _most_edits(a["size"], b["size"]), F.lit(1))

    def verify(pairs: DataFrame) -> DataFrame:
        # The pairs are small and their comparison is long, so they are spread over all tasks by number, not by size.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        most = _most_edits(F.length("line_a"), F.length("line_b"))
        return (
            pairs.join(distinct.select(F.col("node").alias("a"), F.col("line").alias("line_a")), "a")
            .join(distinct.select(F.col("node").alias("b"), F.col("line").alias("line_b")), "b")
            .repartition(tasks, "a", "b")
            .where(F.call_function("levenshtein", "line_a", "line_b", most) >= 0)
            .select("a", "b")
        )

    groups = similarity_groups(postings, needed, verify)
    named = distinct.select("node", "first").join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"), "first")
    kept = named.groupBy("group").agg(F.min("first").alias("kept"))
    return (
        lines.select("row_key", "line_no", "node").join(named.join(kept, "group").select("node", "kept"), "node")
        .where((F.col("row_key") != F.col("kept.row_key")) | (F.col("line_no") != F.col("kept.line_no")))
        .select("row_key", "line_no", F.col("kept.doc_id").alias("kept_doc"), F.col("kept.line_no").alias("kept_line"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc, text, dropped`` for every row: the row itself, its text without repeated lines, and their numbers."""
    dropped = repeated_lines(docs.select("doc_id", "text")).distinct().groupBy("row_key").agg(F.array_sort(F.collect_list("line_no")).alias("dropped"))
    rows = docs.select(F.struct("*").alias("doc"), "text", row_key().alias("row_key")).join(dropped, "row_key", "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("dropped", i))
    return rows.select(
        "doc", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
