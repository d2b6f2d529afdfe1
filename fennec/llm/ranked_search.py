"""Ranked lexical search over a K2-treap of terms and documents.

1. Each task lays a block of documents out as a grid: a row per term, a column per
   document in the order of their keys, and the term's impact in each cell.  A
   quadtree over the grid keeps only quarters that hold a cell, as four bits per
   node, with the highest impact in each quarter.
2. An item looks for its best documents in one block at a time.  It walks down the
   tree on the rows of all its terms together.  A range of documents can't score
   more than the highest impacts of its quarters, so the most promising ranges are
   opened first, and the search ends when no range can beat the documents found.
3. The best documents of all tasks are ranked for each item.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.columns import add_columns
from fennec.llm.words import find_words, slices, sums_by_text, text_bytes, word_hashes

#: Bytes of text in a block of the index.
BLOCK = 8 << 20
#: Items in a packet, and ranges of documents that a search opens at once.
ITEMS, OPENED = 512, 64
#: Parquet checks its memory after so many rows; a block is a large row.
WRITE_OPTIONS = {"parquet.block.size.row.check.min": "1", "parquet.page.size.row.check.min": "1"}
#: Every ASCII byte but letters and digits ends a term.
GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BITS = np.array([b.bit_count() for b in range(16)], np.uint8)


class Corpus(NamedTuple):
    """The number of texts with a term, and of all their terms."""

    docs: int
    terms: int


class Tree(NamedTuple):
    """Nodes from the root down, level by level: which quarters hold a cell, the highest impact, the first child."""

    quarters: np.ndarray
    highest: np.ndarray
    first: np.ndarray
    depth: int


def _spread(x: np.ndarray) -> np.ndarray:
    """Move bit k of 32-bit numbers to bit 2 k."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


def build_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nodes' quarters, how far each node's highest impact is below its parent's, and the tree's depth."""
    depth = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
    codes = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(codes)
    codes, highest = codes[order], impacts[order]
    quarters, below = [np.zeros(len(codes), np.uint8)], []
    for _ in range(depth):
        above = codes >> np.uint64(2)
        first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        top = np.maximum.reduceat(highest, first)
        below.append(np.repeat(top, np.diff(np.append(first, len(codes)))) - highest)
        quarters.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), first))
        codes, highest = above[first], top
    return np.concatenate(quarters[::-1]), np.concatenate([*below, highest][::-1]), depth


def read_tree(quarters: np.ndarray, below: np.ndarray, depth: int) -> Tree:
    """A tree ready for search, with an empty node at its end that stands for quarters without cells."""
    children = _BITS[quarters].astype(np.int64)
    first = np.cumsum(children) - children + 1
    highest = np.append(below, 0).astype(np.int64)
    low, high = 0, 1
    for _ in range(depth):
        sizes = children[low:high]
        low, high = high, high + int(sizes.sum())
        highest[low:high] = np.repeat(highest[low - len(sizes) : low], sizes) - highest[low:high]
    return Tree(np.append(quarters, 0), highest, np.append(first, 0), depth)


def best_columns(tree: Tree, rows: np.ndarray, weights: np.ndarray, keys: np.ndarray, most: int, held: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and keys of the ``most`` best documents among this block's and those ``held``; the lower of two equal ones first.

    A document's score is the sum of ``weights`` times its impacts in ``rows``.  ``keys`` are
    the documents' keys in rising order.  Only scores above 0 count.
    """
    scores, found = held
    nodes = np.zeros((1, len(rows)), np.int64)
    bounds, start, level = tree.highest[nodes] @ weights, np.zeros(1, np.int64), np.full(1, tree.depth)
    while True:
        beats = bounds > 0
        if len(scores) == most:
            beats &= (bounds > scores[-1]) | ((bounds == scores[-1]) & (keys[start] < found[-1]))
        if not beats.all():
            nodes, bounds, start, level = nodes[beats], bounds[beats], start[beats], level[beats]
        if not len(bounds):
            return scores, found
        best = np.argpartition(-bounds, OPENED)[:OPENED] if len(bounds) > OPENED else np.arange(len(bounds))
        done = best[level[best] == 0]
        if len(done):
            scores, found = np.concatenate((scores, bounds[done])), np.concatenate((found, keys[start[done]]))
            order = np.lexsort((found, -scores))[:most]
            scores, found = scores[order], found[order]
        opened = best[level[best] > 0]
        at, left = nodes[opened], level[opened] - 1
        lower = 2 * (rows[None] >> left[:, None] & 1)
        quarters, parts = tree.quarters[at], []
        for half in (0, 1):
            quarter = lower + half
            child = np.where(quarters >> quarter & 1, tree.first[at] + _BITS[quarters & ((1 << quarter) - 1)], len(tree.quarters) - 1)
            parts.append((child, tree.highest[child] @ weights, start[opened] + (half << left), left))
        rest = np.ones(len(bounds), bool)
        rest[best] = False
        nodes, bounds, start, level = (np.concatenate((x[rest], *new)) for x, new in zip((nodes, bounds, start, level), zip(*parts, strict=True), strict=True))
        inside = start < len(keys)
        if not inside.all():
            nodes, bounds, start, level = nodes[inside], bounds[inside], start[inside], level[inside]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: the text's number, the term's hash and its occurrences; and all terms per text."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, GAP)
    hashes, of = word_hashes(words, fold_case=True), words.text_of_word()
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[: len(hashes)])
    return of[first], hashes[first], np.diff(np.append(first, len(hashes))), np.diff(words.texts)


def _pack(x: np.ndarray) -> bytes:
    return len(x).to_bytes(8, "little") + pa.compress(x.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


_INDEX = pa.schema([("keys", pa.binary()), ("terms", pa.binary()), ("holders", pa.binary()), ("quarters", pa.binary()), ("below", pa.binary()), ("depth", pa.int32())])


def _index_block(texts: list[tuple], corpus: Corpus) -> pa.RecordBatch:
    keys, named, of, hashes, times, lengths = (np.concatenate(x) for x in zip(*texts, strict=True))
    order = np.lexsort((keys, ~named))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms, row, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    longer = 75 + 25 * lengths * corpus.docs // max(1, corpus.terms)
    impacts = np.where(named[of], 1_000_000_000 * times // (1000 * times + 12 * longer[of]), 0)
    quarters, below, depth = build_tree(row, place[of], impacts)
    made = _pack(keys[order]), _pack(terms), _pack(holders.astype(np.int32)), _pack(quarters), _pack(below.astype(np.int32)), depth
    return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(made, _INDEX.types, strict=True)], schema=_INDEX)


def corpus_size(docs: DataFrame, text: str = "text") -> Corpus:
    counted = add_columns(docs.select(F.col(text).alias("text")), "text", {"n": T.LongType()}, lambda x: [np.diff(find_words(*text_bytes(x), GAP).texts)], [])
    return Corpus(*counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first())


def build_index(docs: DataFrame, corpus: Corpus, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """An index of all ``docs``, one row per block of documents.

    ``key`` is an integer column.  Terms are known by a 64-bit hash.  Texts with a
    null key count in the corpus statistics but are never found.
    """
    given = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, count = [], 0, 0
        for part in slices(batches, "text", min(block, 4 << 20)):
            of, hashes, times, lengths = _terms(part.column("text"))
            keys, named = pc.fill_null(part.column("key"), 0).to_numpy(), pc.is_valid(part.column("key")).to_numpy(zero_copy_only=False)
            waiting.append((keys, named, of + count, hashes, times, lengths))
            count += len(part)
            size += int(pc.sum(pc.binary_length(part.column("text"))).as_py() or 0)
            if size >= block:
                yield _index_block(waiting, corpus)
                waiting, size, count = [], 0, 0
        if waiting:
            yield _index_block(waiting, corpus)

    return given.mapInArrow(run, "keys binary, terms binary, holders binary, quarters binary, below binary, depth int")


_PACKET = "packet string, items array<bigint>, edges array<bigint>, terms array<bigint>, times array<bigint>"


def _pack_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``ITEMS`` items per row, with each item's terms between two edges."""
    for batch in slices(batches, "text"):
        for at in range(0, len(batch), ITEMS):
            part = batch.slice(at, ITEMS)
            of, hashes, times, _ = _terms(part.column("text"))
            edges = np.searchsorted(of, np.arange(len(part) + 1))
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (part.column("item"), edges, hashes.view(np.int64), times)]
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *lists], ["packet", "items", "edges", "terms", "times"])


def _rows_of(terms: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sought term stands among a block's terms, and whether it does."""
    at = np.minimum(np.searchsorted(terms, sought), max(0, len(terms) - 1))
    return at, terms[at] == sought if len(terms) else np.zeros(len(sought), bool)


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each packet, how many documents of this task hold each of its terms."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for terms, holders, packet, sought in zip(*(batch.column(c) for c in ("terms", "holders", "packet", "sought")), strict=True):
            at, there = _rows_of(_unpack(terms.as_py(), "u8"), sought.values.to_numpy().view(np.uint64))
            held = counts.setdefault(packet.as_py(), np.zeros(len(at), np.int64))
            held[there] += _unpack(holders.as_py(), "i4")[at[there]]
    for packet, held in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([packet] * len(held), pa.string()), pa.array(np.arange(len(held))), pa.array(held)], ["packet", "place", "holders"])


def _search(most: int):
    """The best documents of a task's blocks for each item of each packet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[str, int], tuple] = {}
        for batch in batches:
            for k in range(len(batch)):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                keys, terms = _unpack(row["keys"].as_py(), "i8"), _unpack(row["terms"].as_py(), "u8")
                tree = read_tree(_unpack(row["quarters"].as_py(), "u1"), _unpack(row["below"].as_py(), "i4"), row["depth"].as_py())
                sought, times, edges, weights = (row[c].values.to_numpy() for c in ("sought", "times", "edges", "weights"))
                at, there = _rows_of(terms, sought.view(np.uint64))
                for i, item in enumerate(row["items"].values):
                    own = np.arange(edges[i], edges[i + 1])
                    own = own[there[own] & (weights[own] > 0)]
                    _, *held = best.get((row["packet"].as_py(), i), (None, np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    if len(own):
                        best[row["packet"].as_py(), i] = (item, *best_columns(tree, at[own], times[own] * weights[own], keys, most, tuple(held)))
        for (packet, i), (item, scores, keys) in best.items():
            n = len(scores)
            yield pa.RecordBatch.from_arrays([pa.array([packet] * n, pa.string()), pa.array([i] * n, pa.int64()), pa.array([item.as_py()] * n, pa.int64()), pa.array(keys), pa.array(scores)], ["packet", "place", "item", "key", "score"])

    return run


def search(index: DataFrame, items: DataFrame, corpus: Corpus, folder: str, most: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``items``: ``key``, ``rank``, ``doc_id`` and ``score``.

    ``index`` comes from ``build_index``, best written as a table, as it is read twice.
    Items are compared in packets with each block; the packets are written to
    ``folder``, once more with the weights of their terms, so that only partitions
    that hold packets meet the index.  Rare terms weigh more.  Only scores above 0
    count, and of equal scores the lower ``doc_id`` goes first.  Documents that repeat are
    ranked one by one, and so are repeated items.  Null or empty items find nothing.
    """
    spark, path = index.sparkSession, f"{folder}/items-{uuid.uuid4().hex}"
    items.select(F.col(key).cast("bigint").alias("item"), F.col(text).alias("text")).mapInArrow(_pack_items, _PACKET).write.parquet(path)
    packets = spark.read.parquet(path).withColumnRenamed("terms", "sought")
    # Every packet of items meets every block of documents.
    sought = index.select("terms", "holders").crossJoin(packets.select("packet", "sought"))
    holders = sought.mapInArrow(_count_holders, "packet string, place bigint, holders bigint").groupBy("packet", "place").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * corpus.docs + 2) / (2 * F.col("holders") + 1)))
    weights = holders.groupBy("packet").agg(F.array_sort(F.collect_list(F.struct("place", weight.alias("weight")))).alias("found"))
    packets.join(weights.select("packet", F.col("found.weight").alias("weights")), "packet").write.parquet(f"{path}-weighed")
    weighed = spark.read.parquet(f"{path}-weighed")
    schema = "packet string, place bigint, item bigint, key bigint, score bigint"
    found = index.select("keys", "terms", "quarters", "below", "depth").crossJoin(weighed).mapInArrow(_search(most), schema)
    rank = F.row_number().over(Window.partitionBy("packet", "place").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(F.col("item").alias(key), "rank", F.col("key").alias("doc_id"), "score")
