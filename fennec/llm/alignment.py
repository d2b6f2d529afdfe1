"""Align the tokens of two tokenizers that read the same text.

1. Each task encodes its texts with both vocabularies.  Where a token of each ends
   at the same byte, the text can be cut.  The cuts come from dividing: find a
   common end near the middle of an interval by bisection, and go on with both
   halves.  An interval without a common end inside is a group of tokens.  All
   intervals of one depth are divided in one step.
2. Within a group, tokens whose bytes overlap are linked.  A task numbers the
   distinct id pairs of a slice of texts and keeps its links as such numbers, so
   one row per slice and pair is counted over the corpus.
3. The counts return to the slices, which sum them up for each text.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.bpe import PATTERN
from fennec.llm.words import slices, spans

#: Bytes of text whose tokens a task aligns at once.
SLICE = 4 << 20
_tokenizers: dict[tuple[str, str], tuple] = {}


def read_byte_level(path: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE file, by the bytes that each token stands for; special tokens are left out.

    Such files write each byte as one visible character: printable Latin-1
    characters stand for themselves, and the others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {x["content"] for x in held.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}


def _load(a_path: str, b_path: str) -> tuple:
    """Both tokenizers, the bytes of their tokens, and all ids written with the sign after them, once per worker process."""
    if (a_path, b_path) not in _tokenizers:
        import sentencepiece
        import tiktoken

        # In a byte-level vocabulary, ids follow the order of merges, so they serve as ranks.
        ranks = read_byte_level(a_path)
        a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        of = {i: token for token, i in ranks.items()}
        b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
        sizes = max(of) + 1, len(pieces)
        signs = pa.array([f"{i}{sign}" for size, sign in zip(np.repeat(sizes, 2).tolist(), ",|,;", strict=True) for i in range(size)], pa.large_string())
        _tokenizers[a_path, b_path] = a, [of.get(i, b"") for i in range(sizes[0])], b, pieces, signs
    return _tokenizers[a_path, b_path]


def common_ends(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the rising ends ``a`` are also in ``b``, found by dividing each text's interval of ``a``.

    ``texts`` are the edges of the texts in ``a``; the last end of a text is common.
    """
    common = np.zeros(len(a), bool)
    low, high = texts[:-1][np.diff(texts) > 0], texts[1:][np.diff(texts) > 0]
    common[high - 1] = True
    low, high = low, high - 1  # ends that may divide the interval: from low to before high
    while len(low):
        cut = np.full(len(low), -1)
        asked, reach = np.flatnonzero(high > low), 1
        while len(asked):
            middle = (low[asked] + high[asked]) // 2
            first, last = np.maximum(low[asked], middle - reach + 1), np.minimum(high[asked], middle + reach)
            tried = spans(first, last - first)
            of = np.repeat(np.arange(len(asked)), last - first)
            hit = np.flatnonzero(b[np.minimum(np.searchsorted(b, a[tried]), len(b) - 1)] == a[tried])
            off = np.abs(tried[hit] - middle[of[hit]])
            nearest = hit[np.lexsort((off, of[hit]))]
            nearest = nearest[np.diff(of[nearest], prepend=-1) > 0]
            cut[asked[of[nearest]]] = tried[nearest]
            asked = asked[(cut[asked] < 0) & ((first > low[asked]) | (last < high[asked]))]
            reach *= 4
        found = np.flatnonzero(cut >= 0)
        common[cut[found]] = True
        low, high = np.concatenate((low[found], cut[found] + 1)), np.concatenate((cut[found], high[found]))
        open_ = high > low
        low, high = low[open_], high[open_]
    return common


class Aligned(NamedTuple):
    """Tokens of several texts and their links; ``*_texts`` are the texts' edges in each array."""

    a: np.ndarray
    a_texts: np.ndarray
    b: np.ndarray
    b_texts: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def _flat(lists: list, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all lists, the byte after each token, and the lists' edges."""
    edges = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int64), *(np.asarray(x, np.int64) for x in lists)])
    return ids, np.cumsum(lengths[ids]), edges


def align(a_lists: list, b_lists: list, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Aligned:
    """Groups and links of texts whose tokens join to the same bytes in both lists."""
    a, a_ends, a_texts = _flat(a_lists, a_lengths)
    b, b_ends, b_texts = _flat(b_lists, b_lengths)
    last_a = np.flatnonzero(common_ends(a_ends, b_ends, a_texts))
    last_b = np.searchsorted(b_ends, a_ends[last_a])
    # Between two ends of either kind lies one pair of overlapping tokens.
    ends = np.concatenate((a_ends, np.delete(b_ends, last_b)))
    ends.sort()
    return Aligned(a, a_texts, b, b_texts, last_a + 1, last_b + 1, np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends))


def _digests(found: Aligned, signs: pa.Array, size_a: int, size_b: int) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
    groups_a, groups_b = np.diff(found.a_groups, prepend=0), np.diff(found.b_groups, prepend=0)
    order = np.empty(len(found.a) + len(found.b), np.int64)
    shown_a, shown_b = found.a.copy(), found.b + 2 * size_a
    shown_a[found.a_groups - 1] += size_a
    shown_b[found.b_groups - 1] += size_b
    order[np.arange(len(found.a)) + np.repeat(found.b_groups - groups_b, groups_a)] = shown_a
    order[np.arange(len(found.b)) + np.repeat(found.a_groups, groups_b)] = shown_b
    shown = signs.take(pa.array(order))
    ends = np.frombuffer(shown.buffers()[1], np.int64, len(shown) + 1)[found.a_texts + found.b_texts] if len(shown) else found.a_texts
    data = memoryview(shown.buffers()[2]) if len(shown) else b""
    return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _pack(x: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    held = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(held.reshape(4, n).T).view("<u4").ravel()


_SLICE = pa.schema([("slice", pa.string()), ("rows", pa.binary()), ("links", pa.binary()), ("n_links", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _read(a_path: str, b_path: str, most: int):
    """Align each slice of texts: one row with its texts' results, its links as pair numbers, and its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, a_bytes, b, b_bytes, signs = _load(a_path, b_path)
        a_lengths, b_lengths = (np.array([len(x) for x in held], np.int64) for held in (a_bytes, b_bytes))
        for part in slices(batches, "text", most):
            a_lists, b_lists = [], []
            for text in part.column("text"):
                text = text.as_py() or ""
                ids_a, ids_b = (a.encode_ordinary(" " + text), b.encode(text)) if text else ([], [])
                whole = (" " + text).encode()
                same = b"".join(map(a_bytes.__getitem__, ids_a)) == whole and b"".join(map(b_bytes.__getitem__, ids_b)) == whole
                a_lists.append(np.array(ids_a if same else [], np.int32))
                b_lists.append(np.array(ids_b if same else [], np.int32))
            found = align(a_lists, b_lists, a_lengths, b_lengths)
            pairs, links, times = np.unique(found.b[found.link_b] << 32 | found.a[found.link_a], return_inverse=True, return_counts=True)
            links_of = np.diff(np.searchsorted(found.link_a, found.a_texts))
            groups_of = np.diff(np.searchsorted(found.a_groups, found.a_texts, side="right"))
            rows = {"id": part.column("id"), "n_a": np.diff(found.a_texts), "n_b": np.diff(found.b_texts), "n_groups": groups_of, "n_links": links_of}
            rows = pa.table(rows | {"groups_sha256": _digests(found, signs, len(a_bytes), len(b_bytes))})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_table(rows)
            made = [uuid.uuid4().hex], [sink.getvalue().to_pybytes()], [_pack(links)], [len(links)], [pairs], [times]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(made, _SLICE.types, strict=True)], schema=_SLICE)

    return run


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the links with the best count of their second token, and the sum of all links' counts."""
    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            rows = pa.ipc.open_stream(row["rows"].as_py()).read_all().combine_chunks()
            links = _unpack(row["links"].as_py(), row["n_links"].as_py())
            found = row["counts"].values
            place = found.field("place").to_numpy()
            counts, best = np.zeros((2, len(place)), np.int64)
            counts[place], best[place] = found.field("count").to_numpy(), found.field("best").to_numpy(zero_copy_only=False)
            edges = np.concatenate(([0], np.cumsum(rows.column("n_links").to_numpy())))
            sums = [np.concatenate(([0], np.cumsum(x[links])))[edges] for x in (best, counts)]
            out = rows.append_column("n_best", pa.array(np.diff(sums[0]))).append_column("count_sum", pa.array(np.diff(sums[1])))
            yield from out.to_batches()


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, key: str = "doc_id", text: str = "text", most: int = SLICE) -> DataFrame:
    """How the tokens of two vocabularies fit together in each text of ``docs``.

    ``a_path`` is a byte-level BPE file (``.json``) that reads a space before the
    text, ``b_path`` a sentencepiece model that adds this space itself; by default
    those in ``TOKENIZER_DIR``.  Returns ``key``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups between common ends ``n_groups`` and of overlapping pairs
    ``n_links``, a digest of the groups, ``n_best`` and ``count_sum``.  An id pair's
    count is the number of links in all texts that hold it.  Null or empty texts,
    and texts that a vocabulary can't give back byte by byte, have zeros and the
    digest ''.  Repeated rows and null keys each give a row of their own; other
    columns are ignored.  A task holds one text whole, with about 100 bytes for each byte of it.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")
    given = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = given.schema["id"].dataType
    held = given.mapInArrow(_read(*paths, most), "slice string, rows binary, links binary, n_links bigint, pairs array<bigint>, times array<bigint>").checkpoint()

    counts = held.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count"))
    token = F.shiftright("pair", 32)
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(token)))
    sent = held.select("slice", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    returned = sent.groupBy("slice").agg(F.collect_list(F.struct("place", "count", "best")).alias("counts"))
    joined = held.select("slice", "rows", "links", "n_links").join(returned, "slice", "left").withColumn("counts", F.coalesce("counts", F.array().cast(returned.schema["counts"].dataType)))
    numbers = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    schema = T.StructType([T.StructField("id", kind), *numbers, T.StructField("groups_sha256", T.StringType()), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return joined.mapInArrow(_sum_up, schema).withColumnRenamed("id", key)
