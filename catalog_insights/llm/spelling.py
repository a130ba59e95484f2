"""Spelling variants: words that differ by one letter, found by walking a trie with joins.

Words are read in both directions, so that the letter that differs always lies in
the second half, where few words share a node.  The trie is a table with a row for
every node: its letters, the child behind each, and the letters that follow there.
States (word, position, node, edits) start at the node of each word's first half
and go one level deeper with every join: a state without an edit goes on along its
own word, and also skips a letter or takes another one; a state with an edit must
find its next letter.  A state that ends where a word ends has found a neighbour.
Every level is written to the shared folder, so a lost executor repeats one level.

Words of more than ``TRIE_LETTERS`` letters would need a level for each letter.
One changed letter leaves one half of them as it is, so they meet by equal halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.workspace import cut_lineage, fresh_folder

RUN = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_FACTOR = 10
TRIE_LETTERS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: every maximal run of at least ``MIN_LETTERS`` letters of every text, with A-Z lowered."""
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{MIN_LETTERS},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", _UPPER, _LOWER))


def counted_words(words: DataFrame) -> DataFrame:
    """``word, n`` for the words of at least ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times."""
    counts = words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= MIN_COUNT)


def _letter(word: Column, at: Column) -> Column:
    """The letter at a position from 0; empty behind the end."""
    return F.substring(word, at + 1, F.lit(1))


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word as ``word`` forwards and backwards (``turned``), with ``half``: where its second half begins."""
    n = F.char_length("word")
    forwards = words.select("word", F.lit(False).alias("turned"), F.floor(n / 2).cast("int").alias("half"))
    return forwards.union(words.select(F.reverse("word"), F.lit(True), F.ceil(n / 2).cast("int")))


def _node(prefix: Column) -> Column:
    return F.xxhash64("turned", prefix)


def _write_trie(texts: DataFrame, folder: str) -> None:
    """A row per node, by level: ``node``, ``branches`` (letter, child, letters after it) and ``ending``, the word that ends here."""
    level = F.explode(F.sequence(F.greatest("half", F.lit(1)) - 1, F.char_length("word"))).alias("level")
    steps = texts.select("word", "turned", level).select(
        "level", _node(F.substring("word", F.lit(1), F.col("level"))).alias("node"),
        _letter(F.col("word"), F.col("level")).alias("letter"),
        _node(F.substring("word", F.lit(1), F.col("level") + 1)).alias("child"),
        _letter(F.col("word"), F.col("level") + 1).alias("after"),
        F.when(F.col("level") == F.char_length("word"), F.col("word")).alias("ending"),
    )
    edges = steps.groupBy("level", "node", "letter", "child").agg(F.collect_set("after").alias("after"), F.max("ending").alias("ending"))
    nodes = edges.groupBy("level", "node").agg(
        F.collect_list(F.when(F.col("letter") != "", F.struct("letter", "child", "after"))).alias("branches"), F.max("ending").alias("ending")
    )
    nodes.repartition("level", F.pmod("node", F.lit(16))).write.partitionBy("level").parquet(folder)


def _moves() -> Column:
    """Where a state can go from its node: an array of (position, node, edits)."""
    own, following = _letter(F.col("word"), F.col("position")), _letter(F.col("word"), F.col("position") + 1)
    to = lambda branch, step, edits: F.struct((F.col("position") + step).alias("position"), branch["child"].alias("node"), edits.alias("edits"))
    along = F.transform(F.filter("branches", lambda b: b["letter"] == own), lambda b: to(b, 1, F.col("edits")))
    # A pair with another letter is found from the word with the greater letter, one with a letter more from the longer word.
    other = F.filter("branches", lambda b: (b["letter"] < own) & F.array_contains(b["after"], following))
    skipped = F.filter("branches", lambda b: (b["letter"] == following) & (own != following))
    edited = F.concat(F.transform(other, lambda b: to(b, 1, F.lit(1))), F.transform(skipped, lambda b: to(b, 2, F.lit(1))))
    return F.when(F.col("edits") == 0, F.concat(along, edited)).otherwise(along)


def _trie_pairs(words: DataFrame) -> DataFrame:
    """``word, near`` for words of at most ``TRIE_LETTERS`` letters, each pair at least once in one direction."""
    spark = words.sparkSession
    texts = _both_ways(words.where(F.char_length("word") <= TRIE_LETTERS))
    trie, states = fresh_folder(spark, "word-trie"), fresh_folder(spark, "word-states")
    _write_trie(texts, trie)
    nodes = spark.read.schema("node long, branches array<struct<letter string, child long, after array<string>>>, ending string, level int").parquet(trie)
    schema = "word string, turned boolean, position int, node long, edits int, near string"
    start = texts.select("word", "turned", F.col("half").alias("position"), _node(F.substring("word", F.lit(1), F.col("half"))).alias("node"), F.lit(0).alias("edits"))
    for level in range(MIN_LETTERS // 2, TRIE_LETTERS + 1):
        here = start.where(F.col("position") == level)
        if level > MIN_LETTERS // 2:
            before = spark.read.schema(schema).parquet(f"{states}/{level - 1}")
            here = here.unionByName(before.where("near is null").drop("near"))
        met = here.join(nodes.where(F.col("level") == level).drop("level"), "node")
        at_end = F.col("position") >= F.char_length("word")
        found = F.when((F.col("edits") == 1) & at_end, F.col("ending"))
        # The word without its last letter ends at this node.
        shorter = F.when((F.col("edits") == 0) & (F.col("position") == F.char_length("word") - 1), F.col("ending"))
        done = F.struct("position", "node", "edits", F.coalesce(found, shorter).alias("near"))
        none = F.lit(None).cast("string")
        on = F.transform(_moves(), lambda m: F.struct(m["position"], m["node"], m["edits"], none.alias("near")))
        out = F.concat(F.when(done["near"].isNotNull(), F.array(done)).otherwise(F.array()), F.when(~at_end, on).otherwise(F.array()))
        met.select("word", "turned", F.inline(out)).write.parquet(f"{states}/{level}")
    found = spark.read.schema(schema).parquet(*(f"{states}/{level}" for level in range(MIN_LETTERS // 2, TRIE_LETTERS + 1)))
    back = lambda c: F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    return found.where("near is not null").select(back("word"), back("near"))


def _long_pairs(words: DataFrame) -> DataFrame:
    """``word, near`` where ``word``, the longer one if lengths differ, has more than ``TRIE_LETTERS`` letters."""
    n = F.char_length("word")
    long = words.where(n >= TRIE_LETTERS).select("word", n.alias("n"))
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.xxhash64(F.lit(0), "size", F.substring("word", F.lit(1), half))
    last = F.xxhash64(F.lit(1), "size", F.right("word", F.col("size") - half))
    keyed = lambda sizes: long.withColumn("size", F.explode(sizes)).select("word", "n", "size", F.explode(F.array(first, last)).alias("key"))
    longer = keyed(F.array("n")).where(F.col("n") > TRIE_LETTERS).drop("n", "size")
    near = keyed(F.array("n", F.col("n") + 1)).where(F.col("size") > TRIE_LETTERS).select(F.col("word").alias("near"), "key")
    return longer.join(near, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs, in both directions, that differ by one inserted, deleted or replaced letter."""
    found = _trie_pairs(words).union(_long_pairs(words)).where(F.levenshtein("word", "near", 1) == 1)
    return found.union(found.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: where their forms lead.

    A form occurs ``FORM_FACTOR`` times as often as its word, so chains are short and never circles.
    """
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onwards = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(found.join(onwards, "root", "left"))
        found = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return found


def variants(words: DataFrame) -> DataFrame:
    """Groups the spellings of ``words`` (``word`` column, a row per occurrence; NULLs are skipped).

    Returns a row per distinct word of ``counted_words``: ``word``; ``form``, its most frequent near word
    (ties: the smallest) if that occurs at least ``FORM_FACTOR`` times as often, else NULL; ``root``, where
    forms lead from one to the next, the word itself without a form; ``n``, ``n_near`` and ``form_n``.
    """
    counts = cut_lineage(counted_words(words))
    pairs = near_words(counts.select("word"))
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = pairs.join(others, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    more = -F.col("best.order") >= FORM_FACTOR * F.col("n")
    rows = cut_lineage(counts.join(best, "word", "left").select(
        "word", F.when(more, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(more, -F.col("best.order")).alias("form_n"),
    ))
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
