"""Words and their hashes for whole Arrow columns of text at a time.

Tasks receive Arrow batches.  Instead of looping over words in Python, the
helpers here look at the UTF-8 bytes of many texts at once: they find word
edges with NumPy and hash every word with a polynomial over its bytes.  Hashes
do not depend on the process, so they can be compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
#: Bytes that are hashed at once, so that the 8-byte values for them stay in the processor's cache.
_PART = 1 << 18


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts) - 1), np.diff(self.texts))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[rows[0] : rows[-1]], rows - rows[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, one row at least.

    NumPy needs several 8-byte values per byte of text, so this bounds a task's
    memory whatever the batch size of the session.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def find_words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> Words:
    """Words are the longest runs of bytes outside ``gap``; no word crosses two texts."""
    inside = ~gap[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(offsets)
    opening, closing = edges[edges < len(data)], edges[edges > 0] - 1
    first[opening] = inside[opening]
    last[closing] = inside[closing]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo 2^64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        with np.errstate(over="ignore"):
            held = np.full(max(n, 2 * _PART), base, dtype=np.uint64)
            held[0] = 1
            np.multiply.accumulate(held, out=held)
        _powers[base] = held
    return held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit (splitmix64's last steps)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[65:91] = _BYTE_VALUES[97:123]


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``fold_case`` ignores the case of A to Z."""
    out, at = np.empty(len(words.starts), np.uint64), 0
    values = _FOLDED if fold_case else _BYTE_VALUES
    while at < len(out):
        base = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, base + _PART, side="right")))
        data = words.data[base : words.ends[to - 1]]
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(values[data] * _power(_BASE, len(data))[: len(data)], out=sums[1:])
            starts = words.starts[at:to] - base
            out[at:to] = mix((sums[words.ends[at:to] - base] - sums[starts]) * _power(_INVERSE, len(data))[starts])
        at = to
    return out


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; run i starts at word i."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)


def whole_runs(texts: np.ndarray, n: int) -> np.ndarray:
    """Start words of the runs of ``n`` words that lie within one text."""
    counts = np.maximum(np.diff(texts) - n + 1, 0)
    return spans(texts[:-1], counts)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every span, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total) + shift


def sums_by_text(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range; 0 for a text without any."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return sums[texts[1:]] - sums[texts[:-1]]
