"""SimHash near-duplicates: fingerprints in Gray order under a hierarchical index.

1. Each task folds the hashes of a text's word n-grams into one 64-bit
   fingerprint.  Equal fingerprints count once from here on.
2. Two fingerprints that differ in at most d bits agree on one of d + 1 parts of
   their bits, so fingerprints that share a part meet in a bucket.  A bucket with
   too many fingerprints is parted again by the bits that are still free.
3. A task sorts its buckets by Gray rank, where neighbours differ in few bits,
   and builds a tree over them.  A node holds the bits that all fingerprints
   below it share, less those that its parent holds.  A search adds up the
   differences on its way down, and drops a node with all below it once they
   exceed d.  It also skips nodes whose fingerprints already hang together with
   the one sought, so a dense group costs no comparison of all its pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.columns import add_columns
from fennec.llm.components import components
from fennec.llm.words import text_bytes

SEED = 42
BITS = 64
#: Fingerprints in a bucket before it is parted again: as many as this number of free bits can tell apart.
FREE_BITS = 20
#: Rows for which one task is planned; searches that run at once; pairs of search and node held at once.
PER_PACKET, SEARCHES, PAIRS = 1 << 16, 1 << 14, 1 << 20
#: Children of a node.
FANOUT = 8
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit is set if more than half of the n-gram hashes have it.

    Words are runs without white space, A to Z in lower case.  N-grams count as
    often as they occur; a text with fewer words is one n-gram of them all, and
    a text without words has the fingerprint 0.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts, stops = [0, *ends[:-1]], ends[min(words, len(ends)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(stops), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK], strict=False)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, words: int) -> pa.Array:
    data, offsets = text_bytes(texts)
    held = data.tobytes()
    codes = [fingerprint(held[a:b], words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.array(np.array(codes, np.uint64).view(np.int64))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, leaves first: each node's shared bits that its parent doesn't hold, and their values."""
    shared, values, levels = np.full(len(codes), ~np.uint64(0)), codes, []
    while len(codes) > 1 and len(values) > FANOUT:
        first = np.arange(0, len(values), FANOUT)
        agree = ~(np.bitwise_or.reduceat(values, first) ^ np.bitwise_and.reduceat(values, first))
        above = np.bitwise_and.reduceat(shared, first) & agree
        levels.append((shared & ~np.repeat(above, FANOUT)[: len(values)], values))
        shared, values = above, values[first] & above
    return [*levels, (shared, values)]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places one label, the lowest place that they hang together with."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _labels_above(label: np.ndarray, levels: int) -> list[np.ndarray]:
    """Per level, the label that all places below a node have, or -1."""
    out = [label]
    for _ in range(levels - 1):
        first = np.arange(0, len(out[-1]), FANOUT)
        low, high = np.minimum.reduceat(out[-1], first), np.maximum.reduceat(out[-1], first)
        out.append(np.where(low == high, low, -1))
    return out


def link_codes(codes: np.ndarray, ends: np.ndarray, distance: int) -> np.ndarray:
    """Group codes that differ in at most ``distance`` bits, directly or through others.

    ``codes`` stand in Gray order within each bucket, and ``ends`` tells for each
    code where its bucket ends.  Returns each code's label, the first place of its group.
    """
    label = np.arange(len(codes))
    near = np.flatnonzero((np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance) & (ends[1:] == ends[:-1]))
    label = _merge(label, near, near + 1)
    tree = _tree(codes)
    for low in range(0, len(codes), SEARCHES):
        whole = _labels_above(label, len(tree))
        sought, top = np.arange(low, min(len(codes), low + SEARCHES)), len(tree[-1][0])
        waiting = [(len(tree) - 1, np.repeat(sought, top), np.tile(np.arange(top), len(sought)), np.zeros(len(sought) * top, np.uint8))]
        while waiting:
            level, of, node, differ = waiting.pop()
            own, values = tree[level]
            width = FANOUT**level
            known = label if level == 0 else whole[level]
            open_ = np.flatnonzero((node * width < ends[of]) & ((node + 1) * width > of + 1) & (known[node] != label[of]))
            of, node = of[open_], node[open_]
            differ = differ[open_] + np.bitwise_count((codes[of] ^ values[node]) & own[node])
            near = np.flatnonzero(differ <= distance)
            of, node, differ = of[near], node[near], differ[near]
            if level == 0:
                label = _merge(label, of, node)
                continue
            below, step = len(tree[level - 1][0]), PAIRS // FANOUT
            for at in range(0, len(of), step):
                part = slice(at, at + step)
                child = (node[part, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = np.flatnonzero(child < below)
                waiting.append((level - 1, np.repeat(of[part], FANOUT)[real], child[real], np.repeat(differ[part], FANOUT)[real]))
    return label


def _link_packet(distance: int):
    """Links from each code to the first one of its group, for all buckets of a packet."""

    def run(packet: pa.Table) -> pa.Table:
        codes, mask = (packet.column(c).to_numpy().view(np.uint64) for c in ("code", "mask"))
        order = np.lexsort((gray_rank(codes), codes & mask, mask))
        codes, mask = codes[order], mask[order]
        bucket = codes & mask
        last = np.flatnonzero(np.append((bucket[1:] != bucket[:-1]) | (mask[1:] != mask[:-1]), True)) + 1
        label = link_codes(codes, np.repeat(last, np.diff(last, prepend=0)), distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": codes[linked].view(np.int64), "b": codes[label[linked]].view(np.int64)})

    return run


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def parted(mask: int, parts: int) -> list[int]:
    """``mask`` with one more part of the bits that it leaves free, once for each part."""
    free = [1 << k for k in range(BITS) if not mask >> k & 1]
    return [mask | sum(free[len(free) * k // parts : len(free) * (k + 1) // parts]) for k in range(parts)]


def bucketed(codes: DataFrame, distance: int, most: int = 1 << FREE_BITS) -> DataFrame:
    """Each ``code`` with the ``mask`` of every bucket that it is in; codes that agree on the mask's bits share one.

    Any two codes that differ in at most ``distance`` bits share a bucket.  Buckets of
    more than ``most`` codes are parted while more than ``FREE_BITS`` bits are free.
    The list of these buckets is broadcast: it has at most one row per ``most`` rows.
    """
    masks = parted(0, distance + 1)
    rows = codes.withColumn("mask", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))))
    while masks := [m for m in masks if BITS - m.bit_count() > FREE_BITS]:
        shared = F.col("code").bitwiseAND(F.col("mask")).alias("shared")
        large = rows.groupBy("mask", shared).count().where((F.col("count") > most) & F.col("mask").isin([_signed(m) for m in masks]))
        large = large.select("mask", "shared", F.lit(True).alias("large")).checkpoint()
        if large.isEmpty():
            break
        finer = {m: parted(m, distance + 1) for m in masks}
        table = F.create_map(*(x for m, parts in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in parts)))))
        joined = rows.select("*", shared).join(F.broadcast(large), ["mask", "shared"], "left")
        rows = joined.select("code", F.explode(F.when(F.col("large"), table[F.col("mask")]).otherwise(F.array("mask"))).alias("mask"))
        masks = [p for parts in finer.values() for p in parts]
    return rows


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """For each row of ``docs``: ``key``, ``fingerprint`` (the 64 bits as a bigint) and ``component_id``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, equal
    ones included; ``component_id`` is the lowest key among the rows that links
    connect.  Null and empty texts have the fingerprint 0.  Rows with a null key
    take part and have a null component only if no key is in theirs; repeated
    rows stay.  Other columns are ignored, and an empty table gives no rows.
    """
    given = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = add_columns(given, "text", {"code": T.LongType()}, lambda x: [_fingerprints(x, words)], ["id"]).checkpoint()
    codes = signed.groupBy("code").agg(F.min("id").alias("id")).checkpoint()
    rows = bucketed(codes.select("code"), distance)
    packets = -(-codes.count() * (distance + 1) // PER_PACKET) or 1
    packet: Column = F.pmod(F.xxhash64("mask", F.col("code").bitwiseAND(F.col("mask"))), F.lit(packets))
    links = rows.withColumn("packet", packet).groupBy("packet").applyInArrow(_link_packet(distance), "a bigint, b bigint")
    grouped = codes.join(components(links).withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    lowest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(lowest, "component").select("code", "component_id")
    return signed.join(found, "code").select(F.col("id").alias(key), F.col("code").alias("fingerprint"), "component_id")
