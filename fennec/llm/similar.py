"""N-gram Jaccard join: MinHash bands find candidates, full n-gram sets decide.

1. Each task reduces a text to the lowest values of many hash functions over
   its word n-grams, and folds them into bands.  Texts that share a band are
   candidates; the numbers of bands and rows follow from the wanted recall.
2. Equal texts count once.  Candidates that hang together form a cluster; only
   texts in clusters are shuffled in full.
3. A cluster is dealt out in blocks, and each pair of blocks is compared in its
   own task: the full n-gram sets give the exact similarity of every pair.  A
   large group is spread over many tasks, and a pair never becomes a row: a
   task returns each text's number of links and one link to its neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.columns import add_columns
from fennec.llm.components import components
from fennec.llm.words import find_words, mix, ngram_hashes, text_bytes, whole_runs, word_hashes

#: Texts, and bytes of text, that one block of a cluster holds.
BLOCK_TEXTS, BLOCK_BYTES = 500, 4 << 20
_CHUNK = 1 << 16


def choose_bands(similarity: float, recall: float, most: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find a pair of this similarity with this probability."""
    for rows in range(most, 0, -1):
        share = similarity**rows
        bands = 1 if share >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log1p(-share)))
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no number of bands reaches this recall")


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and each text's range of them.

    A text with fewer words is one n-gram of all its words; a text without
    words has one n-gram that only such texts have.
    """
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    hashes = word_hashes(found)
    counts = np.diff(found.texts)
    out = np.zeros(int(np.maximum(counts - words + 1, 1).sum()), np.uint64)
    edges = np.concatenate(([0], np.cumsum(np.maximum(counts - words + 1, 1))))
    long = counts >= words
    out[np.repeat(long, np.diff(edges))] = ngram_hashes(hashes, words)[whole_runs(found.texts, words)]
    for i in np.flatnonzero(~long):
        own = hashes[found.texts[i] : found.texts[i + 1]]
        out[edges[i]] = ngram_hashes(own, len(own))[0] ^ np.uint64(len(own)) if len(own) else 0
    return out, edges


def _bands(texts: pa.Array, words: int, bands: int, rows: int) -> pa.Array:
    """Each text's band hashes."""
    hashes, edges = shingles(texts, words)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    lows = np.empty((bands * rows, len(texts)), np.uint64)
    at = 0
    while at < len(texts):  # a part at a time stays in the processor's cache
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + _CHUNK, side="right")) - 1)
        part, starts = hashes[edges[at] : edges[to]], edges[at:to] - edges[at]
        for k, factor in enumerate(factors):
            lows[k, at:to] = np.minimum.reduceat(part * factor, starts)
        at = to
    out = np.empty((len(texts), bands), np.uint64)
    for band in range(bands):
        folded = np.full(len(texts), band + 1, np.uint64)
        for row in range(rows):
            folded = mix(folded ^ lows[band * rows + row])
        out[:, band] = folded
    return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), pa.array(out.view(np.int64).ravel()))


def _verify(words: int, similarity: float):
    """Compare the texts of one pair of blocks: per text, its links (copies counted) and the lowest text it hangs together with."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, edges = shingles(table.column("text"), words)
        n = len(table)
        of = np.repeat(np.arange(n), np.diff(edges))
        order = np.lexsort((of, sets))
        sets, of = sets[order], of[order]
        new = np.ones(len(sets), dtype=bool)
        new[1:] = (sets[1:] != sets[:-1]) | (of[1:] != of[:-1])
        sets, of = sets[new], of[new]
        sizes = np.bincount(of, minlength=n)
        _, ids, times = np.unique(sets, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(times[ids] > 1)
        ids, of = np.unique(ids[shared], return_inverse=True)[1], of[shared]
        both = np.zeros((n, n), np.float32)
        width = max(1, (8 << 20) // n)
        for low in range(0, int(ids.max()) + 1 if len(ids) else 0, width):
            some = slice(*np.searchsorted(ids, [low, low + width]))
            held = np.zeros((n, min(width, int(ids.max()) + 1 - low)), np.float32)
            held[of[some], ids[some] - low] = 1
            both += held @ held.T
        linked = both >= similarity * (sizes[:, None] + sizes[None] - both) - 1e-6
        np.fill_diagonal(linked, False)
        label = np.arange(n)
        while True:
            lowest = np.minimum(label, np.where(linked, label[None], n).min(axis=1, initial=n))
            lowest = lowest[lowest]
            if (lowest == label).all():
                break
            label = lowest
        block, pair = table.column("block").to_numpy(), (table.column("first")[0].as_py(), table.column("second")[0].as_py())
        if pair[0] != pair[1]:  # links within a block are counted where it meets itself
            linked &= block[:, None] != block[None]
        links = linked @ table.column("copies").to_numpy()
        digest = table.column("digest")
        return pa.table({"digest": digest, "peer": digest.take(pa.array(label)), "links": pa.array(links.astype(np.int64)), "whole": table.column("whole")})

    return run


def text_digest(text: str) -> Column:
    """A 128-bit digest of a text; a null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """For each row of ``docs``: ``key``, ``group_id`` and ``n_links``.

    ``n_links`` counts the other rows whose sets of ``words``-word n-grams have
    a Jaccard similarity of ``similarity`` or more, equal texts included.
    ``group_id`` is the lowest key among the rows that such links connect; a
    row without links is its own group.  A pair at exactly ``similarity``
    becomes a candidate with probability ``recall``, and more alike pairs more
    surely.  Texts without words, nulls included, are alike only to each other.
    Rows with a null key take part and have a null group only if no key is in
    their group.  Other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    given = docs.select(F.col(key).alias("id"), text_digest(text).alias("digest"), F.col(text).alias("text"))
    signed = add_columns(given, "text", {"bands": T.ArrayType(T.LongType()), "n_bytes": T.LongType()}, lambda x: [_bands(x, words, bands, rows), np.diff(text_bytes(x)[1])], ["id", "digest"]).checkpoint()

    texts = signed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes"))
    banded = signed.join(texts.select("digest", F.col("id").alias("first_id")), "digest").where(F.col("id").eqNullSafe(F.col("first_id")))
    banded = banded.select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("b"), F.max("digest").alias("high")).where(F.col("b") != F.col("high"))
    clusters = components(banded.join(shared, "band").select(F.col("digest").alias("a"), "b"))

    members = clusters.withColumnRenamed("node", "digest").join(texts, "digest")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES), F.lit(1)).cast("int").alias("blocks"))
    members = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    fetched = given.join(members, ["id", "digest"]).unionByName(given.where(F.col("id").isNull()).drop("id").join(members.where(F.col("id").isNull()), "digest"))
    pairs = fetched.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component",
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        "block",
        "digest",
        "text",
        "copies",
        (F.col("blocks") == 1).alias("whole"),
    )
    pairs = pairs.dropDuplicates(["component", "first", "second", "digest"])
    checked = pairs.groupBy("component", "first", "second").applyInArrow(_verify(words, similarity), "digest binary, peer binary, links bigint, whole boolean").checkpoint()

    split = components(checked.where(~F.col("whole")).select(F.col("digest").alias("a"), F.col("peer").alias("b")))
    groups = checked.where("whole").select("digest", F.col("peer").alias("component")).union(split)
    links = checked.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = texts.join(groups, "digest", "left").join(links, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    lowest = joined.groupBy("component").agg(F.min("id").alias("group_id"))
    found = joined.join(lowest, "component").select("digest", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "digest").join(found, "digest").select(F.col("id").alias(key), "group_id", "n_links")
