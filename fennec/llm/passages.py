"""Substring dedup: cut passages that an earlier document already has.

A passage is any window of consecutive words.  Windows that follow each other
and share a minimiser (the lowest hash of the short word runs in them) travel
together as one packed string to the bucket of that minimiser, so equal
windows always meet.  There, sorting brings equal windows together and shows
the lowest document of each.

Each task first does the same among its own texts and sends only windows that
are new to it.  A passage that a third of all documents share thus reaches its
bucket once per slice of input, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.columns import numbered
from fennec.llm.words import SPACE, Words, find_words, ngram_hashes, slices, spans, text_bytes, whole_runs, word_hashes

#: Bytes of text that a task compares at once, and for which one bucket is made.
SLICE, PER_BUCKET = 8 << 20, 4 << 20
MINIMISER_WORDS = 3


def _word_ids(words: Words) -> np.ndarray:
    """Equal numbers for equal words, exactly."""
    ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    held = words.data[~SPACE[words.data]]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(held)])
    return column.dictionary_encode().indices.to_numpy()


def _seen_before(words: Words, hashes: np.ndarray, at: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Which windows (starting at words ``at``) also start in a text with a lower ``owner``."""
    out = np.zeros(len(at), dtype=bool)
    if not len(at):
        return out
    values = ngram_hashes(hashes, width)[at]
    order = np.lexsort((owner, values))
    new = np.ones(len(order), dtype=bool)
    new[1:] = values[order][1:] != values[order][:-1]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.flatnonzero(first != order)
    if not len(later):
        return out
    ids = _word_ids(words)
    mine, lowest = order[later], first[later]
    equal = np.ones(len(later), dtype=bool)
    for k in range(width):
        equal &= ids[at[mine] + k] == ids[at[lowest] + k]
    out[mine] = equal & (owner[mine] > owner[lowest])
    for value in np.unique(values[mine[~equal]]):  # different windows with one hash: compare the words themselves
        known: dict[bytes, int] = {}
        for i in order[np.searchsorted(values[order], value) : np.searchsorted(values[order], value, side="right")]:
            out[i] = known.setdefault(ids[at[i] : at[i] + width].tobytes(), owner[i]) < owner[i]
    return out


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive windows with equal values in ``same``."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1] + 1
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(at)))


def _minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For the window at each word, the lowest hash of the short word runs in it."""
    low = ngram_hashes(hashes, MINIMISER_WORDS)
    left, step = width - MINIMISER_WORDS + 1, 1
    while step * 2 <= left:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return np.minimum(low[: len(low) - (left - step)], low[left - step :])


_SENT = "bucket int, owners binary, starts binary, packed binary"
_CUT = "owner bigint, first int, last int"


def _send(width: int, buckets: int):
    """Compare a slice's texts, and pack the windows that are new in it by bucket."""

    def rows(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, bytes | None]]:
        data, offsets = text_bytes(part.column("text"))
        words = find_words(data, offsets)
        hashes, at = word_hashes(words), whole_runs(words.texts, width)
        if not len(at):
            return
        text = np.repeat(np.arange(len(part)), np.maximum(np.diff(words.texts) - width + 1, 0))
        owner, base = part.column("owner").to_numpy()[text], words.texts[text]
        seen = _seen_before(words, hashes, at, owner, width)
        cut, count = _runs(at[seen], text[seen])
        if len(cut):
            first = (at - base)[seen][cut]
            yield int(owner[0] % buckets), owner[seen][cut], np.stack((first, first + count + width - 1)).astype(np.int32), None
        at, text, owner, base = at[~seen], text[~seen], owner[~seen], base[~seen]
        lowest = _minimisers(hashes, width)[at]
        start, count = _runs(at, text, lowest)
        bucket = (lowest[start] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        start, count, bucket = start[order], count[order], bucket[order]
        held = data.tobytes()
        begins, ends = words.starts[at[start]].tolist(), words.ends[at[start] + count + width - 2].tolist()
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            packed = b"\0".join([held[a:b] for a, b in zip(begins[low:high], ends[low:high], strict=True)])
            lengths = np.array(ends[low:high]) - begins[low:high]
            yield int(bucket[low]), owner[start[low:high]], np.stack(((at - base)[start[low:high]], lengths)).astype(np.int32), packed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            held = [(b, _squeeze(o.tobytes()), _squeeze(s.tobytes()), None if p is None else _squeeze(p)) for b, o, s, p in rows(part)]
            if held:
                b, o, s, p = zip(*held, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(b, pa.int32()), *(pa.array(x, pa.binary()) for x in (o, s, p))], ["bucket", "owners", "starts", "packed"])

    return run


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)


def _unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _compare(width: int):
    """Find the windows of a bucket that a lower document has, as ranges of words to cut."""

    def run(table: pa.Table) -> pa.Table:
        out, owners, starts, packed = [], [], [], []
        for o, s, p in zip(*(table.column(c).to_pylist() for c in ("owners", "starts", "packed")), strict=True):
            o, s = np.frombuffer(_unsqueeze(o), np.int64), np.frombuffer(_unsqueeze(s), np.int32).reshape(2, -1)
            if p is None:
                out.append((o, s[0], s[1]))
            else:
                owners.append(o)
                starts.append(s)
                packed.append(_unsqueeze(p) + b"\0")
        if packed:
            owner, (first, lengths) = np.concatenate(owners), np.concatenate(starts, axis=1).astype(np.int64)
            data = np.frombuffer(b"".join(packed), np.uint8)
            edges = np.concatenate(([0], np.cumsum(lengths + 1)))
            # The byte after each string becomes white space, whatever bytes the words hold.
            data = data.copy()
            data[edges[1:] - 1] = 0x20
            words = find_words(data, edges)
            at = whole_runs(words.texts, width)
            run_of = np.repeat(np.arange(len(owner)), np.maximum(np.diff(words.texts) - width + 1, 0))
            seen = _seen_before(words, word_hashes(words), at, owner[run_of], width)
            cut, count = _runs(at[seen], run_of[seen])
            of = run_of[seen][cut]
            begin = first[of] + at[seen][cut] - words.texts[of]
            out.append((owner[of], begin, begin + count + width - 1))
        owner, begin, end = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"owner": pa.array(owner, pa.int64()), "first": pa.array(begin.astype(np.int32)), "last": pa.array(end.astype(np.int32))})

    return run


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """Ranges of words (``first`` to before ``last``) of ``owner`` that windows of a lower key cover."""
    given = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("owner"), F.col(text).alias("text"))
    total = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(max(1, -(-total // PER_BUCKET)))
    return given.mapInArrow(_send(width, buckets), _SENT).groupBy("bucket").applyInArrow(_compare(width), _CUT)


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """``docs`` without the words covered by a window that a document with a lower key has too.

    Words are runs of anything but ASCII white space and are compared
    unchanged.  Windows are judged on the input, not on what is left.  The text
    keeps its other words with the white space after them.  ``n_words`` and
    ``n_removed`` are added, or replace columns of these names.  A null text
    stays null and has no words.  Rows with a null key neither lose words nor
    make others lose them; nor do rows that share a key, to each other.
    """
    docs = docs.drop("n_words", "n_removed")
    given, names = numbered(docs)
    return _remove(given, names[key], names[text], width).toDF(*names, "n_words", "n_removed")


def _remove(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    cuts = repeated_ranges(docs, key, text, width).groupBy("owner").agg(F.collect_list(F.struct("first", "last")).alias("_cuts"))
    joined = docs.join(cuts, F.col(key) == F.col("owner"), "left").drop("owner")
    names = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words bigint, n_removed bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            column = part.column(text)
            data, offsets = text_bytes(column)
            words = find_words(data, offsets)
            cuts = part.column("_cuts")
            counts = np.diff(cuts.offsets.to_numpy()) if len(part) else np.zeros(0, np.int64)
            held = cuts.flatten()
            counts = np.where(np.asarray(cuts.is_valid()), counts, 0)
            base = np.repeat(words.texts[:-1], counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, base + held.field("first").to_numpy(), 1)
            np.add.at(change, base + held.field("last").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            keep = np.ones(len(data), dtype=bool)
            text_end = np.repeat(offsets[1:], np.diff(words.texts))
            until = np.minimum(np.append(words.starts[1:], len(data)), text_end)
            keep[spans(words.starts[gone], (until - words.starts)[gone])] = False
            left = np.concatenate(([0], np.cumsum(keep)))[offsets]
            valid = pa.array(np.asarray(column.is_valid())).buffers()[1] if column.null_count else None
            cleaned = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[keep]), valid).cast(column.type)
            removed = np.concatenate(([0], np.cumsum(gone)))[words.texts]
            made = {text: cleaned, "n_words": pa.array(np.diff(words.texts)), "n_removed": pa.array(np.diff(removed))}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in [*names, "n_words", "n_removed"]], [*names, "n_words", "n_removed"])

    return joined.select(*names, "_cuts").mapInArrow(run, schema)
