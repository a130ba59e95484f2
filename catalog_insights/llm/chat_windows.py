"""Chat transcripts as training texts of bounded length.

A long conversation is cut into windows of whole turns.  Running sums of the turns'
estimated tokens choose the cuts.  Every window begins with the conversation's system
turn and repeats a few turns from before the cut as context.  Only assistant turns
that are new in a window are targets, so each is learned once.

Turns are marked as in ChatML.  Where a text itself holds a control string, a
backslash goes behind the string's first character (and one more, if there are some
already), which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
START, END = "<|im_start|>", "<|im_end|>"
# What follows the first character of a control string.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def estimated_tokens(text: Column) -> Column:
    return F.ceil(F.octet_length(text) / 4) + 5


def windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, n_repeated, targets`` from ``conv_id, turn, role, text`` rows.

    ``n_repeated`` counts the turns at the beginning that an earlier window has as new ones.
    ``targets`` are the ``start, length`` of assistant texts to learn, in characters of ``text``.
    A window stays within ``budget`` estimated tokens unless a single turn, or the system turn, is longer.
    NULL texts and roles are empty; line breaks in roles become spaces.  Turns that share a number
    all stay, ordered by role and text.
    """
    turn = F.struct(
        F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "said")
    until = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    span = Window.partitionBy("conv_id", "window")
    rows = (
        turns.select("conv_id", "turn", turn.alias("said"))
        .withColumn("system", F.first(F.when(F.col("said.role") == "system", F.col("said"))).over(until))
        .withColumn("at", F.row_number().over(ordered))
    )
    heading = (F.col("at") == 1) & (F.col("said.role") == "system")
    room = budget - history - F.coalesce(estimated_tokens(F.col("system.text")), F.lit(0))
    rows = (
        rows.withColumn("system", F.first("system").over(until))
        .withColumn("tokens", F.when(heading, 0).otherwise(estimated_tokens(F.col("said.text"))))
        .withColumn("step", F.greatest(F.floor(room / 2), F.lit(1)))
        .withColumn("end", F.sum("tokens").over(until))
        .withColumn("long", (F.col("tokens") > F.col("step")).cast("int"))
        # A long turn gets a window of its own: the count of long turns changes before and behind it.
        .withColumn("breaks", F.sum("long").over(until) + F.coalesce(F.sum("long").over(earlier), F.lit(0)))
        .withColumn("block", F.struct(F.floor(F.greatest(F.col("end") - 1, F.lit(0)) / F.col("step")).alias("b"), "breaks"))
        .withColumn("changed", (F.col("block") != F.lag("block").over(ordered)).cast("int"))
        .withColumn("window", F.coalesce(F.sum("changed").over(until), F.lit(0)))
        .withColumn("span_end", F.max("end").over(span))
        .withColumn("last", F.max("window").over(Window.partitionBy("conv_id")))
    )
    recent = (F.col("end") - F.col("tokens") >= F.col("span_end") - history) & (F.col("window") < F.col("last")) & ~heading
    places = F.array(F.struct("window", F.lit(True).alias("new")), F.when(recent, F.struct((F.col("window") + 1).alias("window"), F.lit(False).alias("new"))))
    is_first = F.col("at") == F.min("at").over(span)
    again = F.when(is_first & (F.col("window") > 0), F.col("system"))
    placed = rows.withColumn("again", again).select(
        "conv_id", "at", "said", "again", F.explode(places).alias("place")
    ).where("place is not null")
    formatted = lambda t: F.concat(F.lit(START), escaped(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(f"{END}\n"))
    item = F.struct("at", F.col("place.new").alias("new"), F.col("said.role").alias("role"), formatted(F.col("said")).alias("text"),
                    F.length(escaped(F.col("said.role"))).alias("role_length"))
    grouped = placed.groupBy("conv_id", F.col("place.window").alias("window")).agg(
        F.array_sort(F.collect_list(item)).alias("turns"),
        F.first(F.when(F.col("place.new") & F.col("again").isNotNull(), formatted(F.col("again"))), ignorenulls=True).alias("system"),
    )
    head = F.coalesce("system", F.lit(""))

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + len(START) + t["role_length"] + 1
        target = F.struct(start.alias("start"), (F.length(t["text"]) - len(START) - t["role_length"] - 1 - len(END) - 1).alias("length"))
        added = F.when(t["new"] & (t["role"] == "assistant"), F.array(target)).otherwise(F.array().cast("array<struct<start:int,length:int>>"))
        return F.struct((state["at"] + F.length(t["text"])).alias("at"), F.concat(state["targets"], added).alias("targets"))

    begin = F.struct(F.length(head).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))
    return grouped.select(
        "conv_id", "window",
        F.concat(head, F.array_join(F.col("turns.text"), "")).alias("text"),
        (F.size(F.filter("turns", lambda t: ~t["new"])) + F.col("system").isNotNull().cast("int")).alias("n_repeated"),
        F.aggregate("turns", begin, step, lambda state: state["targets"]).alias("targets"),
    )


def read_windows(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, formatted_chars``: each conversation's turns and target texts, read from its windows."""
    pieces = F.split("text", r"<\|im_end\|>\n", -1)
    turns = F.transform(F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated")), lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, F.lit(len(START) + 1), F.length(p)), "\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text"),
    ))
    learned = F.transform("targets", lambda t: unescaped(F.substring("text", t["start"] + 1, t["length"])))
    part = F.struct("window", turns.alias("turns"), learned.alias("learned"))
    return formatted.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.sum(F.length("text")).alias("formatted_chars")
    ).select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learned").alias("learned"), "formatted_chars")


def digests(formatted: DataFrame) -> DataFrame:
    """What the windows hold, as numbers and checksums: a row for each conversation, read from the formatted texts."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_windows(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
