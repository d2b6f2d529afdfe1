"""Connected components of a table of links, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.sources.io import write_report

#: A node with more than this share of all link ends is joined by broadcast, so there are at most as many as one over it.
HOT_SHARE = 0.001


def _with_lowest(pairs: DataFrame, lowest: DataFrame, ends: int) -> DataFrame:
    """Add ``low``, the lowest neighbour of ``a``; the links of a node with very many don't meet in one task."""
    most = max(1, int(ends * HOT_SHARE))
    hot = F.broadcast(lowest.where(F.col("links") > most).select("a", F.col("low").alias("_hot")))
    split = pairs.join(hot, "a", "left")
    rest = split.where("_hot is null").join(lowest.where(F.col("links") <= most).select("a", "low"), "a")
    return split.where("_hot is not null").select("a", "b", F.col("_hot").alias("low")).unionByName(rest.select("a", "b", "low"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``), as ``node`` and ``component``.

    A component is named by its lowest node.  Every round points the higher
    neighbours of each node at its lowest one, then each node and its other
    neighbours at the lowest, until nothing changes; a chain of n links takes
    about log n rounds.  Each round is written to ``folder`` and read again, so a
    lost task repeats one round at most.  Links with a null end, or from a node to
    itself, are ignored.
    """
    spark = links.sparkSession
    given = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, count = None, 0
    while True:
        write_report(given, f"{folder}/round-{count}")
        held = spark.read.parquet(f"{folder}/round-{count}")
        ends, digest = held.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (ends, digest) == seen or not ends:
            return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(held.select("b", "b")).distinct()
        seen, count = (ends, digest), count + 1
        both = held.union(held.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"), F.count(F.lit(1)).alias("links"))
        higher = _with_lowest(both, lowest, 2 * ends).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("links"))
        given = _with_lowest(higher, lowest, ends).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low")).distinct()
