"""Word hashes of many texts at once.

Python tasks receive texts as Arrow columns.  Walking them word by word is
slow, so these helpers find the words of a whole column in its byte buffer and
hash them with NumPy.  A word is a run of characters other than space and
``\\t`` to ``\\r``, with A-Z lowered; ``ALPHANUMERIC`` gives runs of letters and
digits instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256, dtype=np.uint8)

WHITESPACE = np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8))
ALPHANUMERIC = (_BYTES < 128) & ~np.isin(
    _BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUES = mix(_LOWERED.astype(np.uint64) + np.uint64(1))
_UP = _powers(_BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; ``starts`` and ``ends`` are byte positions."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``size`` bytes of text, so that memory does not depend on the batch size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (NULL as empty), and where each begins, with the end as last entry."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run of bytes, from running sums over blocks of whole runs."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        block = data[starts[i] : ends[j - 1]]
        up, down = (_UP, _DOWN) if len(block) < len(_UP) else (
            _powers(_BASE, len(block)), _powers(pow(_BASE, -1, 1 << 64), len(block)))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * up[: len(block)], out=sums[1:])
        at = starts[i:j] - starts[i]
        out[i:j] = (sums[ends[i:j] - starts[i]] - sums[at]) * down[at]
        i = j
    return mix(out)


def words_of(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> Words:
    """All words of all texts; no word crosses from one text into the next."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    before = np.concatenate([[True], ~inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.concatenate([~inside[1:], [True]])
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    return Words(data, starts, ends, hash_runs(data, starts, ends), np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring entries (of texts in a row: the caller skips those that cross a border)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : k + len(total)] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mix(total + np.uint64(n))


def as_long(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed longs."""
    return hashes.view(np.int64)
