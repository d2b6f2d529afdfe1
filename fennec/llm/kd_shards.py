"""Shards of near equal bytes that keep alike documents together: a k-d tree over metadata.

All documents start in one leaf.  While leaves are larger than the target, each
is split at the weighted median of its widest dimension.  The median comes
from sums per value: first over coarse values, then over the high bits of the
groups inside the one that holds the middle, then over the groups that share
these bits.  So no task sorts a leaf's rows, or all its groups.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group of equal texts stays whole if that shifts at most this share of a leaf.
SHIFT = 0.03
#: Groups that differ only in so many low bits are summed up together first.
LOW_BITS = 16
#: Parts into which the rows of one group are dealt.
PARTS = 32


def text_dimensions(text: str = "text", language: str = "lang") -> dict[str, Column]:
    """Two coarse whole numbers per document: the length of its text, in steps of about 1%, and its language's letters."""
    code = F.coalesce(F.col(language), F.lit(""))
    letter = [F.ascii(F.substring(code, k, 1)) for k in (1, 2)]
    return {"length": F.floor(64 * F.log2(1 + F.coalesce(F.length(text), F.lit(0)))).cast("bigint"), "language": (letter[0] * 256 + letter[1]).cast("bigint")}


def shared_position(rows: DataFrame, dimensions: list[str], group: str = "group") -> DataFrame:
    """``rows`` with the lowest value of each dimension in their group, so that a group has one position.

    Only groups whose rows differ are joined back.  Each has a copy per part, and its rows are dealt
    to the parts by a hash, so a group with very many rows is spread over tasks.
    """
    lowest = rows.groupBy(F.col(group).alias("_of")).agg(*(f(d).alias(f"_{n}{d}") for d in dimensions for n, f in (("", F.min), ("high_", F.max))))
    apart = reduce(or_, (F.col(f"_{d}") < F.col(f"_high_{d}") for d in dimensions))
    lowest = lowest.where(apart).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = rows.withColumn("_dealt", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int"))
    joined = dealt.join(lowest, (F.col(group) == F.col("_of")) & (F.col("_dealt") == F.col("_part")), "left")
    return joined.select(*(F.coalesce(f"_{c}", c).alias(c) if c in dimensions else F.col(c) for c in rows.columns))


def kd_shards(rows: DataFrame, dimensions: list[str], target_bytes: float, key: str = "id", weight: str = "size", group: str = "group") -> DataFrame:
    """``rows`` with ``shard``, from 0: leaves of near equal sums of ``weight``, each ``target_bytes`` at most or just above.

    ``dimensions`` are columns of whole numbers with few different values.  Rows
    of equal dimensions and ``group`` (a whole number) stay in one shard unless
    that would make the leaves uneven; such a group is split by a hash of
    ``key``.  The number of leaves is a power of two.  Only one cut per leaf
    comes to the driver.  An empty table stays empty.
    """
    total = rows.agg(F.sum(weight)).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, total / target_bytes)) - 1e-6)) if total else 0
    whole = rows.agg(*(f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max)))).first()
    share = F.xxhash64(F.lit("share"), key).bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    placed = rows.withColumn("shard", F.lit(0)).withColumn("_share", share)
    for _ in range(depth):
        cuts = _cuts(placed, dimensions, weight, group, {d: max(1, whole[f"high_{d}"] - whole[f"low_{d}"]) for d in dimensions})
        found = rows.sparkSession.createDataFrame(cuts, "shard int, _widest int, _coarse array<bigint>, _group bigint, _left double")
        joined = placed.join(F.broadcast(found), "shard")  # one row per leaf
        own = _turned(dimensions)
        same = own == F.col("_coarse")
        right = (own > F.col("_coarse")) | (same & (F.col(group) > F.col("_group"))) | (same & (F.col(group) == F.col("_group")) & (F.col("_share") >= F.col("_left")))
        placed = joined.withColumn("shard", F.col("shard") * 2 + right.cast("int")).select(placed.columns)
    return placed.drop("_share")


def _turned(dimensions: list[str]) -> Column:
    """A row's dimensions, the widest of its leaf first."""
    turns = [F.array(*(F.col(d) for d in dimensions[k:] + dimensions[:k])) for k in range(len(dimensions))]
    return F.element_at(F.array(*turns), F.col("_widest") + 1)


def _at_half(held: DataFrame, value: str, weight: str, leaf: Window) -> DataFrame:
    """Per leaf the value at which the sum of weights, from ``_base`` on, passes ``_half``."""
    sums = held.groupBy("shard", "_widest", "_coarse", "_half", "_base", value).agg(F.sum(weight).alias("w"), F.count("*").alias("n"))
    sums = sums.withColumn("_before", F.col("_base") + F.sum("w").over(leaf.orderBy(value)) - F.col("w"))
    return sums.where((F.col("_before") < F.col("_half")) & (F.col("_before") + F.col("w") >= F.col("_half")))


def _cuts(placed: DataFrame, dimensions: list[str], weight: str, group: str, ranges: dict[str, int]) -> list[tuple]:
    """Per leaf: the widest dimension, the coarse value and group at the weighted median, and the share of that group to its left."""
    coarse = placed.groupBy("shard", *dimensions).agg(F.sum(weight).alias("w"))
    leaf = Window.partitionBy("shard")
    width = F.array(*((F.max(d).over(leaf) - F.min(d).over(leaf)) / F.lit(float(ranges[d])) for d in dimensions))
    coarse = coarse.withColumn("_width", width).withColumn("_widest", (F.array_position("_width", F.array_max("_width")) - 1).cast("int"))
    coarse = coarse.withColumn("_coarse", _turned(dimensions)).withColumn("_half", F.sum("w").over(leaf) / 2)
    coarse = coarse.withColumn("_before", F.sum("w").over(leaf.orderBy("_coarse")) - F.col("w"))
    middle = coarse.where((F.col("_before") < F.col("_half")) & (F.col("_before") + F.col("w") >= F.col("_half")))
    middle = middle.select("shard", *dimensions, "_widest", "_coarse", "_half", F.col("_before").alias("_base"))

    held = placed.join(F.broadcast(middle), ["shard", *dimensions]).withColumn("_high", F.shiftright(group, LOW_BITS))  # one row per leaf
    high = _at_half(held, "_high", weight, leaf).select("shard", "_high", F.col("_before").alias("_base"))
    fine = _at_half(held.drop("_base").join(F.broadcast(high), ["shard", "_high"]), group, weight, leaf)
    missing = F.col("_half") - F.col("_before")
    nearest = (missing * 2 >= F.col("w")).cast("double")
    left = F.when((F.least(missing, F.col("w") - missing) <= SHIFT * 2 * F.col("_half")) | (F.col("n") == 1), nearest).otherwise(missing / F.col("w"))
    return [tuple(x) for x in fine.select("shard", "_widest", "_coarse", F.col(group), left).collect()]
