"""Token ids in Parquet files that can be read in parts.

Documents are written in ascending order of their id.  Token ids are a list column
with dictionary encoding (two bytes an id or less, before compression); the columns
beside it are delta encoded.  Row groups and pages are small enough that a reader
that looks for a range of documents, or only for lengths and offsets, skips the rest
by the page index.

Byte-level BPE never joins characters across a single space before a visible
character or between a letter and a comma, and most words repeat.  So texts are divided there,
many at once as Arrow columns, and only the distinct words of a batch are looked up.  Every task remembers
the ids of words it has seen lately; others go to the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_insights.llm.words import slices
from catalog_insights.llm.workspace import map_batches

END_ID = 0
MAX_REMEMBERED = 300_000
# More text at once repeats more words.
SLICE_BYTES = 4 << 20
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}
_BLANK_AFTER_SPACE = re.compile(r" (?=\s|$)")
# How GPT-2's tokenizer divides texts, and the characters that stand for bytes in its vocabulary:
# printable ones for themselves, the others from 256 on.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHER = sorted(set(range(256)) - set(_OWN))
_BYTE_CHARACTERS = [chr(b if b in _OWN else 256 + _OTHER.index(b)) for b in range(256)]
# Further places where pieces always end: before marks behind a letter or digit, and around a single line break.
# ``_ALONE`` opens words that no space precedes.
_ALONE = "\0"
_BEFORE_MARK = r"([\pL\pN])([.,;:!?])"
_LINE_BREAK = r"([\pL\pN.,;:!?])\n([\pL\pN])"
# What no added token may hold, as texts are divided there.
_DIVIDED = re.compile(r"[^\W_][.,;:!?\n]|[.,;:!?]\n|\n[^\W_]|\0")
_encoders: dict[int, Encoder] = {}


def divides_as_gpt2(tokenizer: str) -> bool:
    """Whether a tokenizer file divides and encodes texts the way the shortcuts of ``Encoder`` take for granted."""
    parts = json.loads(tokenizer)
    before, model = parts.get("pre_tokenizer") or {}, parts["model"]
    return (
        parts.get("normalizer") is None and model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] or _DIVIDED.search(t["content"]) for t in parts.get("added_tokens", []))
    )


def _listed(words: pa.Array) -> list[str]:
    """Words that hold no space as Python strings; dividing one long text is many times faster than converting each."""
    if not len(words):
        return []
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py().split(" ")


class Encoder:
    """Encodes texts with a tokenizer, given as the text of its JSON file.

    Gives what the tokenizer's own ``encode`` gives.  That walks through every text again, which
    takes several times as long as looking up words it has seen.  Only byte-level BPE of
    GPT-2's kind allows that; with another tokenizer every text goes to its ``encode``.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.shortcuts = divides_as_gpt2(tokenizer)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.of_word: dict[str, bytes] = {}
        self.used_before: dict[str, bytes] = {}
        self.of_piece: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        found = self.of_piece.get(piece)
        if found is None:
            tokens = self.model.tokenize("".join([_BYTE_CHARACTERS[b] for b in piece.encode()]))
            found = self.of_piece[piece] = array("i", [t.id for t in tokens]).tobytes()
        return found

    def _ids(self, text: str) -> bytes:
        """The ids of a text: by its pieces, or by the tokenizer where characters are rare or special."""
        if self.shortcuts and not self.special.search(text):
            if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
                return self._piece(text)
            if text.replace("\n", "").replace("\t", "").isprintable():
                return b"".join(map(self._piece, _PIECES.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of words; most are letters behind a space, which are one piece."""
        seen, tokenize, space = self.of_word, self.model.tokenize, _BYTE_CHARACTERS[ord(" ")]
        seen.update({w: self.used_before[w] for w in words if w in self.used_before})
        words = [w for w in words if w not in self.used_before]
        plain = self.shortcuts and not self.special.search(" ".join(words))
        for word in words:
            if plain and word.isalpha():
                text = word if word.isascii() else "".join([_BYTE_CHARACTERS[b] for b in word.encode()])
                seen[word] = array("i", [t.id for t in tokenize(space + text)]).tobytes()
            else:
                seen[word] = self._ids(word[1:] if word[0] == _ALONE else f" {word}")

    def _joined(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that have a visible character behind every space, in a row, and each text's number of ids."""
        divided = pc.replace_substring_regex(texts, _BEFORE_MARK, rf"\1 {_ALONE}\2")
        divided = pc.replace_substring_regex(divided, _LINE_BREAK, f"\\1 {_ALONE}\n {_ALONE}\\2")
        words = pc.split_pattern(pc.binary_join_element_wise(_ALONE, divided, ""), " ")
        firsts, distinct = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py(), words.flatten().dictionary_encode()
        seen, later = self.of_word, _listed(distinct.dictionary)
        self._learn([w for w in later if w not in seen])
        held = [seen[w] for w in later]
        sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
        which = distinct.indices.to_numpy()
        ids, starts, counts = np.frombuffer(b"".join(held), np.int32), np.cumsum(sizes) - sizes, sizes[which]
        ends = np.cumsum(counts)
        places = np.repeat(starts[which] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return ids[places], np.add.reduceat(counts, firsts) if len(firsts) else counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``END_ID`` after each, and where each text ends."""
        if len(self.of_word) > MAX_REMEMBERED:  # words that come again are taken over from the older ones
            self.of_word, self.used_before = {}, self.of_word
        if len(self.of_piece) > MAX_REMEMBERED:
            self.of_piece.clear()
        listed = texts.to_pylist()
        apart = np.array([not self.shortcuts or _ALONE in t or bool(_BLANK_AFTER_SPACE.search(t)) for t in listed], bool)
        found, sizes = self._joined(texts.filter(pa.array(~apart)))
        alone = [np.frombuffer(self._ids(listed[i]), np.int32) for i in np.flatnonzero(apart)]
        counts = np.empty(len(listed), np.int64)
        counts[~apart], counts[apart] = sizes, [len(x) for x in alone]
        ends = np.cumsum(counts + 1)
        ids = np.full(ends[-1] if len(ends) else 0, END_ID, np.int32)
        joined = np.ones(len(ids), bool)
        joined[ends - 1] = False
        for i, own in zip(np.flatnonzero(apart), alone, strict=True):
            ids[ends[i] - 1 - len(own) : ends[i] - 1] = own
            joined[ends[i] - 1 - len(own) : ends[i] - 1] = False
        ids[joined] = found
        return ids, ends


def _encoded(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(tokenizer.encode())
        if key not in _encoders:  # kept between tasks, with the words it has seen
            _encoders[key] = Encoder(tokenizer)
        before = 0
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, ends = _encoders[key].encode(part.column("text"))
                ends = np.concatenate([[0], ends])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "offset": pa.array(before + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)), "tokens": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                })
                before += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Writes ``doc_id, part, offset, n_tokens, tokens`` for every row of ``docs`` to a new folder.

    ``offset`` counts the ids before a document in its file, and ``part`` orders the
    files.  Every document ends with ``END_ID``; NULL texts are empty.  NULL ids come first, and
    equal ids are ordered by a hash of their text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    encoded = map_batches(rows, _encoded(tokenizer), "doc_id long, offset long, n_tokens long, tokens array<int>")
    encoded.withColumn("part", F.spark_partition_id()).write.options(**FILE_OPTIONS).parquet(folder)


def _with_starts(rows: DataFrame, folder: str) -> DataFrame:
    """``start`` in place of ``part, offset``: the number of ids in all documents before.

    The files' lengths are broadcast, one row per file; their sums are read from two columns.
    """
    files = rows.sparkSession.read.parquet(folder).groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    starts = F.broadcast(files.select("part", before.alias("before")))
    start = (F.col("before") + F.col("offset")).alias("start")
    return rows.join(starts, "part").select("doc_id", start, *(c for c in rows.columns if c not in {"doc_id", "part", "offset"}))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document; ``start`` counts the ids of all documents before it."""
    return _with_starts(spark.read.parquet(folder), folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        ids, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        ends = ends - ends[0]
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "part", "offset", "n_tokens")}, "ids_crc32": pa.array(sums, pa.int64()),
        })


def checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, to compare copies of them."""
    rows = spark.read.parquet(folder).select("doc_id", "part", "offset", "n_tokens", "tokens")
    summed = map_batches(rows, _checksums, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")
    return _with_starts(summed, folder)
