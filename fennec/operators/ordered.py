"""Order-dependent operators that scale past one task.

A window with ``ORDER BY`` but no ``PARTITION BY`` runs in a single task,
and a window partitioned by a handful of keys runs one task per key, so a
hot key holding a third of the rows would sit in one task.  ``rank_within``
ranks counts per value instead.  ``running_total`` spreads the ordered work:

1. range-partition the rows on the full sort key (Spark samples the key, so
   even a hot group is split across tasks; equal keys stay together);
2. within each partition, already sorted, compute a local result in one
   streaming pass over Arrow batches (``mapInPandas``);
3. from that output, count or sum per partition -- a table with one row per
   partition (and group) -- and turn it into offsets with a window over
   that tiny table;
4. broadcast the offsets (bounded by the partition count) and add them.

Both consumers of step 2 sit on the same range exchange, which Spark
reuses, so they see the same rows in the same partitions; the range bounds
are deterministic for a given input, so a lost executor's tasks recompute
the same assignment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.functions.rounding import exact_mean

_NULL_KEY = "\u0000<null>"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_frame(pdf: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    k = pdf[list(keys)].astype(object)
    return k.where(k.notna(), _NULL_KEY)


def _new_run(k: pd.DataFrame) -> np.ndarray:
    """True where a row's key differs from the previous row's."""
    if len(k) == 0:
        return np.zeros(0, dtype=bool)
    changed = (k != k.shift()).any(axis=1).to_numpy()
    changed[0] = True
    return changed


def in_order(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Sort all rows.  With ``num_partitions``, that many tasks share them, however well the rows compress."""
    if not num_partitions:
        return df.orderBy(*order)
    return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    out: str,
    scale: int = 2,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows whose key is <= this row's.

    The key is ``order_by`` ascending with NULLs first; rows with equal keys
    share one total, as with the default ``RANGE`` frame.  Values are summed
    exactly as integers in units of ``10**-scale``; what a value has beyond
    ``scale`` decimals is summed beside them as a double.  NULL values add nothing.
    The rows come out in the order of the key.
    """
    p = _partitions(df, num_partitions)
    factor = 10**scale
    sort_cols = [F.col(c).asc_nulls_first() for c in order_by]
    given = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    # Values that fill a long, and those that are no numbers, are left to the doubles.
    whole = F.abs(given) < F.lit(2.0**53 / factor)
    units = F.when(whole, F.rint(given * F.lit(float(factor))).cast("long")).otherwise(F.lit(0).cast("long"))
    ranged = (
        df.repartitionByRange(p, *sort_cols)
        .withColumn("_units", units)
        .withColumn("_rest", given - F.col("_units") / F.lit(float(factor)))
        .withColumn("_pid", F.spark_partition_id())
    )

    keys = list(order_by)
    schema = T.StructType(
        ranged.schema.fields + [T.StructField("_local", T.LongType()), T.StructField("_local_rest", T.DoubleType())]
    )

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {"_local": ("_units", 0), "_local_rest": ("_rest", 0.0)}
        pending: pd.DataFrame | None = None
        for batch in batches:
            pdf = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            if len(pdf) == 0:
                continue
            run = np.cumsum(_new_run(_key_frame(pdf, keys)))
            tail = run == run[-1]
            done = pdf[~tail].copy()
            if len(done):
                last_of_run = np.searchsorted(run[~tail], run[~tail], side="right") - 1
                for total, (part, before) in sums.items():
                    cum = before + done[part].to_numpy().cumsum()
                    done[total] = cum[last_of_run]
                    sums[total] = part, cum[-1]
                yield done
            pending = pdf[tail].reset_index(drop=True)
        if pending is not None and len(pending):
            yield pending.assign(**{total: before + pending[part].sum(skipna=False) for total, (part, before) in sums.items()})

    scanned = ranged.sortWithinPartitions(*sort_cols).mapInPandas(local, schema)
    # Offsets come from the scanned rows themselves, so both branches read
    # the one range exchange and agree on every row's partition.
    totals = scanned.groupBy("_pid").agg(F.sum("_units").alias("_total"), F.sum("_rest").alias("_total_rest"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_total_rest").over(before), F.lit(0.0)).alias("_offset_rest"),
    )
    total = (F.col("_offset") + F.col("_local")).cast("double") / F.lit(float(factor)) + (F.col("_offset_rest") + F.col("_local_rest"))
    return (
        scanned.join(F.broadcast(offsets), "_pid")
        .withColumn(out, total)
        .drop("_pid", "_units", "_rest", "_local", "_local_rest", "_offset", "_offset_rest")
    )


def rank_within(df: DataFrame, group: str, value: str, out: str, band: float = 1000.0) -> DataFrame:
    """Add ``out`` = 1 + rows of the same ``group`` with a strictly larger ``value``.

    Equal values share a rank and the next rank skips (SQL ``RANK`` over
    ``value`` descending, NULLs last).  A NULL group is a group of its own.

    Only counts are ranked: rows are counted per distinct value, and values
    fall into bands of width ``band``.  One window runs inside each band, one
    over the bands' totals, and the ranks are joined back by value.  Adaptive
    execution splits the join of a value that very many rows share.
    """
    place = F.floor(F.nanvl(F.col("_value").cast("double"), F.lit(float("inf"))) / band)
    counts = df.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_band", place)
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_group", "_band").orderBy(F.col("_value").desc_nulls_last()).rowsBetween(*earlier)
    above = Window.partitionBy("_in").orderBy(F.col("_of").desc_nulls_last()).rowsBetween(*earlier)
    bands = counts.groupBy(F.col("_group").alias("_in"), F.col("_band").alias("_of")).agg(F.sum("_n").alias("_total"))
    bands = bands.select("_in", "_of", F.coalesce(F.sum("_total").over(above), F.lit(0)).alias("_above"))
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranked = ranked.join(bands, F.col("_group").eqNullSafe(F.col("_in")) & F.col("_band").eqNullSafe(F.col("_of")))
    ranks = ranked.select("_group", "_value", (F.col("_above") + F.col("_before") + 1).alias(out))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value"))
    return df.join(ranks, same).drop("_group", "_value")


def attach_group_mean(
    df: DataFrame, group: str, value: str, out: str, scale: int = 6, over: DataFrame | None = None
) -> DataFrame:
    """Add ``out`` = mean of ``value`` over the rows of ``over`` (default: ``df``) in the row's ``group``.

    The means are a partial aggregate with one row per group, joined back on a
    NULL-safe key.  They are broadcast, so no row of ``df`` is shuffled and a group
    that holds most rows stays spread over many tasks; the groups must be few, like
    countries or tiers.  The mean is an exact decimal sum divided by the count.
    """
    means = (df if over is None else over).groupBy(F.col(group).alias("_mgroup")).agg(exact_mean(value, scale).alias(out))
    return df.join(F.broadcast(means), F.col(group).eqNullSafe(F.col("_mgroup"))).drop("_mgroup")
