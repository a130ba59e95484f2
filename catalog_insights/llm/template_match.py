"""Benchmark decontamination by question templates.

A leaked benchmark item is often re-parameterised: the same question with other
numbers, names or units.  Here all texts are reduced to templates, in which
numbers, names and units are typed placeholders (*slots*); benchmark and
documents are then joined on hashed windows of ``WINDOW`` template words.  Runs of
matching windows must cover ``MIN_COVER`` words of an item (or the whole item, if
shorter), and the slots must be replaced consistently: every value of the item by
one value in the document throughout.  Equal values can have different roles, so a match
also counts where slots conflict, if its literal words or a consistent stretch are long enough.
Windows of fewer than ``MIN_LITERAL`` literal words say little, so their slots must be equal.

The benchmark's windows mark a table of cells of fixed size, which every task
tests its documents against, so only windows that probably match are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_insights.llm.cells import may_hold, occupied
from catalog_insights.llm.shingle_join import row_key
from catalog_insights.llm.words import ALPHANUMERIC, as_long, mix, slices, windows, words_of
from catalog_insights.llm.workspace import cut_lineage, map_batches

WINDOW = 8
MIN_LITERAL = 5
MIN_COVER = 13
SALTS = 32
UNITS = (
    "mm cm dm km mg kg ml cl kw kwh mph kph hz khz mhz ghz kb mb gb tb inch inches foot feet yard yards mile miles "
    "metre metres meter meters kilometre kilometres kilometer kilometers gram grams kilogram kilograms ton tons tonne "
    "tonnes litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars euro euros pound pounds cent cents percent degree degrees"
)
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_UNIT_HASHES = np.sort(words_of(pa.array([UNITS])).hashes)
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_STOP = np.isin(_BYTES, list(b".!?:\n"))
_SLOT = mix(np.arange(1, 4, dtype=np.uint64) << np.uint64(40))


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of all texts: their hashes, the slots' values (0 for literal words), and each text's bounds.

    Words are runs of letters and digits.  With a digit, a word is a number; a unit
    name after a number is a unit; a capitalised word inside a sentence, followed by
    a small letter, is a name.  Neighbouring slots of one type count as one, so that
    ``1,250.5`` or ``New York`` can stand for ``7`` or ``Rome``.
    """
    words = words_of(texts, ALPHANUMERIC)
    data, starts, n = words.data, words.starts, len(words.starts)
    if not n:
        return words.hashes, words.hashes, words.bounds
    kind = np.zeros(n, np.int8)
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    accented = (first == 0xC3) & (second >= 0x80) & (second < 0x9F)
    after = data[np.minimum(starts + 1 + accented, len(data) - 1)]
    capital = (_CAPITAL[first] | accented) & ~_CAPITAL[after] & ~ALPHANUMERIC[after]
    stops = np.flatnonzero(_STOP[data])
    opens = np.ones(n, bool)
    opens[1:] = np.searchsorted(stops, starts[1:]) > np.searchsorted(stops, starts[:-1])
    opens[words.bounds[:-1][words.bounds[:-1] < n]] = True
    kind[capital & ~opens] = _NAME
    digits = np.flatnonzero(_DIGIT[data])
    kind[np.searchsorted(digits, words.ends) > np.searchsorted(digits, starts)] = _NUMBER
    at = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
    kind[1:][(_UNIT_HASHES[at] == words.hashes)[1:] & (kind[:-1] == _NUMBER)] = _UNIT
    opens_text = np.zeros(n + 1, bool)
    opens_text[words.bounds] = True
    leads = np.ones(n, bool)
    leads[1:] = (kind[1:] == _WORD) | (kind[1:] != kind[:-1]) | opens_text[1:n]
    kept = np.flatnonzero(leads)
    values = np.add.reduceat(words.hashes * np.uint64(3) ^ np.uint64(1), kept)
    slot = kind[kept] != _WORD
    hashes = np.where(slot, _SLOT[kind[kept] - 1], words.hashes[kept])
    return hashes, np.where(slot, values, np.uint64(0)), np.searchsorted(kept, words.bounds)


def _windows(key: str, lengths: list[int], wanted: np.ndarray | None):
    """Windows of every text: ``key, at, n_words, size, window, slots``; with ``wanted``, only those in its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, values, bounds = templates(part.column("text"))
                texts = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                literal = np.concatenate([[0], np.cumsum(values == 0)])
                exact = np.where(values == 0, hashes, values)
                for size in lengths:
                    found = windows(hashes, size)
                    if not len(found):
                        continue
                    last = len(found) + size - 1
                    fits = texts[: len(found)] == texts[size - 1 : last]
                    telling = literal[size : last + 1] - literal[: len(found)] >= MIN_LITERAL
                    found = np.where(telling, found, windows(exact, size))
                    if size < WINDOW:  # a shorter window is a whole short item
                        fits &= wanted is not None or np.diff(bounds)[texts[: len(found)]] == size
                    if wanted is not None:
                        fits &= may_hold(wanted, found)
                    at = np.flatnonzero(fits)
                    slots = values[at[:, None] + np.arange(size)]
                    text = texts[at]
                    yield pa.record_batch({
                        key: part.column(key).take(pa.array(text)),
                        "at": pa.array(at - bounds[text]), "n_words": pa.array(np.diff(bounds)[text]),
                        "size": pa.array(np.full(len(at), size, np.int64)), "window": pa.array(as_long(found[at])),
                        "slots": pa.ListArray.from_arrays(
                            pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(as_long(slots.ravel()))),
                    })

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones; a row for each document and item.

    Columns: ``doc_id, row_key`` (see ``shingle_join.row_key``), ``item_id``,
    ``covered`` and ``item_words`` (template words), ``doc_at`` (the first one's position
    in the document), ``changed_slots`` (distinct slot values that differ; 0 for a
    plain copy).  ``docs`` needs ``doc_id, text`` and ``benchmark`` ``item_id, text``; NULL
    texts are empty and match nothing, as do items of fewer than ``MIN_LITERAL``
    template words.  Repeated rows give one row.
    """
    columns = "long, at long, n_words long, size long, window long, slots array<long>"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    lengths = list(range(MIN_LITERAL, WINDOW + 1))
    items = cut_lineage(map_batches(items, _windows("item_id", lengths, None), f"item_id {columns}").distinct())
    used = sorted(row["size"] for row in items.select("size").distinct().collect())  # at most WINDOW values
    texts = docs.select(F.col("doc_id").cast("long"), "text").select("doc_id", row_key().alias("row_key"), "text")
    ids = texts.select(F.struct("doc_id", "row_key").alias("doc"), "text")
    found = map_batches(ids, _windows("doc", used, occupied(items, "window")), f"doc struct<doc_id:long,row_key:long>, {columns[6:]}")
    salted = items.select(
        "item_id", "window", F.col("at").alias("item_at"), F.col("n_words").alias("item_words"),
        F.col("slots").alias("item_slots"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    places = F.expr("sequence(item_at, item_at + size - 1)")
    literal = F.filter(places, lambda at: F.get("item_slots", (at - F.col("item_at")).cast("int")) == 0)
    part = F.struct("item_at", (F.col("item_at") + F.col("size")).alias("item_end"), places.alias("places"), pairs.alias("slots"))
    united = lambda arrays: F.array_distinct(F.flatten(arrays))
    consistent = lambda slots: F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda x: x["item_slots"])))

    def consistent_from(first: Column) -> Column:
        """Whether the ``MIN_COVER`` words from the window ``first`` on match with consistent slots."""
        inside = F.filter("parts", lambda x: (x["item_at"] >= first["item_at"]) & (x["item_end"] <= first["item_at"] + MIN_COVER))
        whole = F.size(united(F.transform(inside, lambda x: x["places"]))) == MIN_COVER
        return whole & consistent(united(F.transform(inside, lambda x: x["slots"])))

    enough = F.when(F.col("covered") == F.col("item_words"), WINDOW).otherwise(MIN_COVER)
    runs = (
        found.withColumn("salt", F.pmod("doc.row_key", F.lit(SALTS)).cast("int"))
        .join(salted, ["window", "salt"])
        .groupBy("doc", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.max("item_words").alias("item_words"),
            F.size(united(F.collect_set(places))).alias("covered"),
            F.size(united(F.collect_set(literal))).alias("literal"),
            F.min("at").alias("doc_at"),
            united(F.collect_set(pairs)).alias("slots"),
            F.collect_set(part).alias("parts"),
        )
        .where(F.col("covered") >= F.least(F.lit(MIN_COVER), "item_words"))
        .where(consistent(F.col("slots")) | (F.col("literal") >= enough) | F.exists("parts", consistent_from))
        .withColumn("changed_slots", F.size(F.filter("slots", lambda x: x["item_slots"] != x["slots"])))
    )
    best = F.max_by(F.struct("covered", "item_words", "doc_at", "changed_slots"), F.struct("covered", -F.col("doc_at")))
    return (
        runs.groupBy("doc", "item_id").agg(best.alias("best"))
        .select("doc.*", "item_id", "best.*")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark items; all columns and repeated rows are kept."""
    found = benchmark_matches(docs, benchmark).select(F.col("row_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return rows.join(found, "key", "left_anti").select("doc.*")
