"""Byte-level BPE encoding and decoding with each distinct word encoded once.

A word is a run of visible characters with the one space before it, or a run of
white space.  The split pattern of the vocabulary never joins two words, so
their tokens can be found apart.  Each slice of documents sends its distinct
words, dealt out by hash, and keeps the order of its words as numbers.  Every
distinct word of the corpus is then encoded in one place, and its token ids
return to the slices, where the documents are put together again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.columns import numbered
from fennec.llm.packets import pack_numbers, unpack_numbers
from fennec.llm.words import Words, slices, spans, text_bytes, word_hashes

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of Unicode's white space: one byte, after 0xC2, or after one of the other pairs.
_BLANK, _AFTER_C2 = np.isin(np.arange(256), [*range(9, 14), 32]), (0x85, 0xA0)
_AFTER_PAIR = {(0xE1, 0x9A): (0x80,), (0xE2, 0x80): (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF), (0xE2, 0x81): (0x9F,), (0xE3, 0x80): (0x80,)}

#: Bytes of text in one slice, and for which one bucket of distinct words is made.
SLICE, PER_BUCKET = 12 << 20, 16 << 20
_encoders: dict[int, object] = {}


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file; by default the multilingual one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(held):
    """One encoder per worker process and vocabulary."""
    if held.id not in _encoders:
        import tiktoken

        _encoders[held.id] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=held.value, special_tokens={})
    return _encoders[held.id]


class _Shared:
    """A broadcast value with a number that tells vocabularies apart in a worker."""

    def __init__(self, spark, value):
        self.held = spark.sparkContext.broadcast(value)
        self.id = hash(frozenset(value.items()))

    @property
    def value(self):
        return self.held.value


_SENT = "slice bigint, bucket int, ordered boolean, lengths binary, body binary"
_SENT_ARROW = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), ("ordered", pa.bool_()), ("lengths", pa.binary()), ("body", pa.binary())])


def _squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=5).compress(data, asbytes=True)


def _unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _blanks(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    out = _BLANK[data]
    second = np.flatnonzero(data[:-1] == 0xC2) + 1
    second = second[np.isin(data[second], _AFTER_C2)]
    out[second] = out[second - 1] = True
    third = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)) + 2
    for (one, two), last in _AFTER_PAIR.items():
        found = third[(data[third - 2] == one) & (data[third - 1] == two) & np.isin(data[third], last)]
        out[found] = out[found - 1] = out[found - 2] = True
    return out


def _word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the words of some texts start; together they cover every byte.

    The last white space before visible characters is a word of its own, or
    part of the next word if it is a space.
    """
    blank, edge = _blanks(data), np.zeros(len(data) + 1, bool)
    edge[texts] = True
    edge = edge[:-1]
    starts = edge.copy()
    starts[1:] |= blank[1:] != blank[:-1]
    visible = np.flatnonzero(starts & ~blank)
    visible = visible[~edge[visible]]
    last = data[visible - 1]
    starts[visible[last == 32]] = False
    wide = np.where(last < 0x80, 1, np.where(data[visible - 2] == 0xC2, 2, 3))
    starts[visible - wide] = True
    return np.flatnonzero(starts)


def _split(text: str, keep: list[str], buckets: int):
    """Per slice: an ``ordered`` row with its other columns and word order, and a row of distinct words per bucket.

    The r-th most common word of bucket b has the number r * buckets + b, so
    common words have low numbers; equally common ones stand in alphabetical
    order.  Both make the rows compress well.  The slice's name includes a
    digest of its words, so parts of two different attempts never mix.
    """

    def pack(k: int, part: pa.RecordBatch) -> pa.RecordBatch:
        data, texts = text_bytes(part.column(text))
        starts = _word_starts(data, texts)
        per_row = pa.array(np.diff(np.searchsorted(starts, texts)))
        ends = np.append(starts, len(data))
        words = _cut(data, ends).dictionary_encode()
        flat, ranked = words.indices.to_numpy(), pc.sort_indices(words.dictionary).to_numpy().astype(np.int64)
        held = words.dictionary.take(pa.array(ranked))
        del words, starts, ends
        common = np.argsort(-np.bincount(flat, minlength=len(ranked))[ranked], kind="stable")
        data, ends = _bytes_of(held.take(pa.array(common)))
        name = int.from_bytes(blake2b(data, digest_size=8, salt=f"{TaskContext.get().partitionId()}.{k}".encode()[:16]).digest(), "little", signed=True)
        bucket = (word_hashes(Words(data, ends[:-1], ends[1:], ends[:-1])) % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        dealt = common[by_bucket]
        number = np.empty(len(dealt), np.int32)
        number[ranked[dealt]] = (np.arange(len(dealt)) - np.repeat(edges[:-1], np.diff(edges))) * buckets + bucket[by_bucket]
        rest = pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), per_row], [*keep, "_words"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rest.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(rest)
        rows = [(name, name % buckets, True, pack_numbers(number[flat]), sink.getvalue().to_pybytes())]
        data, ends = _bytes_of(held.take(pa.array(dealt)))
        for b in np.flatnonzero(np.diff(edges)).tolist():
            own = ends[edges[b] : edges[b + 1] + 1]
            rows.append((name, b, False, pack_numbers(np.diff(own)), _squeeze(data[own[0] : own[-1]].tobytes())))
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), _SENT_ARROW.types, strict=True)], schema=_SENT_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, part in enumerate(slices(batches, text, SLICE)):
            yield pack(k, part)

    return run


def _cut(data: np.ndarray | bytes, ends: np.ndarray) -> pa.Array:
    """The words between each two of the places ``ends`` of joined bytes."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of words, and where each word starts, with the end of the last."""
    if not len(words):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(words.buffers()[2], np.uint8), np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)


def _encode_words(held: _Shared):
    """Encode the distinct words of a bucket; each slice gets the ids of its own words in their order."""

    def run(table: pa.Table) -> pa.Table:
        encode, rows, asked, lengths, bodies = _encoder(held).encode_ordinary, [], [], [], []
        for name, bucket, ordered, numbers, body in zip(*(table.column(c) for c in _SENT_ARROW.names), strict=True):
            if ordered.as_py():
                rows.append((name.as_py(), bucket.as_py(), True, numbers.as_py(), body.as_py()))
            else:
                asked.append((name.as_py(), bucket.as_py()))
                lengths.append(unpack_numbers(numbers.as_py()))
                bodies.append(_unsqueeze(body.as_py()))
        words = _cut(b"".join(bodies), np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)).dictionary_encode()
        ids = [encode(word.decode()) for word in words.dictionary.to_pylist()]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        tokens, starts = np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum()), np.cumsum(counts) - counts
        edges, found = np.cumsum([0, *map(len, lengths)]), words.indices.to_numpy()
        for (name, bucket), a, b in zip(asked, edges[:-1], edges[1:], strict=True):
            own = found[a:b]
            rows.append((name, bucket, False, pack_numbers(counts[own]), pack_numbers(tokens[spans(starts[own], counts[own])])))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), _SENT_ARROW.types, strict=True)], schema=_SENT_ARROW)

    return run


def _assemble(keep: list[str], buckets: int):
    """Put the documents of a slice together from its word order and its words' token ids."""

    def run(table: pa.Table) -> pa.Table:
        order, none = None, np.zeros(0, np.int32)
        counts, tokens = [none] * buckets, [none] * buckets
        for bucket, ordered, lengths, body in zip(*(table.column(c) for c in ("bucket", "ordered", "lengths", "body")), strict=True):
            if ordered.as_py():
                order, rest = unpack_numbers(lengths.as_py()).view(np.int32), pa.ipc.open_stream(body.as_py()).read_all().combine_chunks()
            else:
                counts[bucket.as_py()], tokens[bucket.as_py()] = unpack_numbers(lengths.as_py()).view(np.int32), unpack_numbers(body.as_py()).view(np.int32)
        sizes = np.array([len(x) for x in counts], np.int32)
        if order is None or (order // buckets >= sizes[order % buckets]).any():
            raise RuntimeError("a slice of documents changed while it was read again; run the job once more")
        ends = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
        at = (np.cumsum(sizes) - sizes).astype(np.int32)[order % buckets] + order // buckets
        found = words.take(pa.array(at))
        last = np.concatenate(([0], np.cumsum(rest.column("_words").to_numpy())))
        return pa.table([*(rest.column(c) for c in keep), pa.ListArray.from_arrays(found.offsets.take(pa.array(last)), found.values)], [*keep, "tokens"])

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, the token ids of the whole text, instead of the text.

    Each match of the split pattern is encoded separately, without special
    tokens.  A null or empty text has no tokens.  ``keep`` names the other
    columns to return (default: all); one named ``tokens`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, "tokens")]
    given, named = numbered(docs.select(*keep, text))
    text, names, keep = named[text], keep, [named[c] for c in keep]
    total = given.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = int(max(1, -(-total // PER_BUCKET)))
    held = _Shared(docs.sparkSession, ranks)
    schema = T.StructType([*(given.schema[c] for c in keep), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    encoded = given.mapInArrow(_split(text, keep, buckets), _SENT).groupBy("bucket").applyInArrow(_encode_words(held), _SENT)
    return encoded.groupBy("slice").applyInArrow(_assemble(keep, buckets), schema).toDF(*names, "tokens")


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", column: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, looked up in the table of tokens.

    The table has one row per token of the vocabulary, so each task holds it
    whole.  Null or empty ``tokens`` give no bytes; an unknown id is an error.
    """
    held = _Shared(encoded.sparkSession, ranks)
    names = [c for c in encoded.columns if c != column]
    schema = T.StructType([*(encoded.schema[c] for c in names), T.StructField(column, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = {rank: token for token, rank in held.value.items()}
        table = pa.array([of.get(i) for i in range(max(of, default=-1) + 1)], pa.large_binary())
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                lists = part.column(tokens)
                found = table.take(lists.flatten())
                if found.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                # The bytes of all tokens lie in one row; a text ends where its last token does.
                last = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
                ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[last] if len(found) else last * 0
                made = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), made.cast(pa.binary())], [*names, column])

    return encoded.select(names).mapInArrow(run, schema)
