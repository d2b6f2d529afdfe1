"""Equal-width histograms per series, with empty bins.

Bins span each series' own minimum to maximum; bin ``b`` covers
``[lo, hi)`` and the last bin also holds the maximum.  A constant series
spans ``x - 0.5`` to ``x + 0.5``.  Edges are ``lo + i * step`` and a value's
bin is found from its scaled offset and then corrected against the edges,
the way NumPy's ``histogram`` does, so counts agree with it exactly.

Work: one partial aggregate for the bounds (one row per series), a
broadcast of those bounds (bounded by the number of series, which the caller
fixes), one partial aggregate of counts, and a left join from the tiny bin
grid so empty bins appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, series: Column, value: Column, bins: int) -> DataFrame:
    """``series, bin, lo, hi, count`` for the non-NULL values of each series.

    ``series`` must take a small fixed set of labels (the bounds are
    broadcast); rows with a NULL series or value are dropped.
    """
    vals = df.select(series.alias("series"), value.cast("double").alias("x")).where(
        F.col("series").isNotNull() & F.col("x").isNotNull()
    )
    bounds = (
        vals.groupBy("series")
        .agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"))
        .withColumns(
            {
                "first_edge": F.when(F.col("x_min") == F.col("x_max"), F.col("x_min") - 0.5).otherwise(
                    F.col("x_min")
                ),
                "last_edge": F.when(F.col("x_min") == F.col("x_max"), F.col("x_max") + 0.5).otherwise(
                    F.col("x_max")
                ),
            }
        )
        .withColumn("step", (F.col("last_edge") - F.col("first_edge")) / F.lit(float(bins)))
        .select("series", "first_edge", "last_edge", "step")
    )

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("last_edge")).otherwise(
            i.cast("double") * F.col("step") + F.col("first_edge")
        )

    norm = F.lit(float(bins)) / (F.col("last_edge") - F.col("first_edge"))
    raw = F.floor((F.col("x") - F.col("first_edge")) * norm).cast("int")
    binned = vals.join(F.broadcast(bounds), "series").withColumn(
        "idx", F.least(raw, F.lit(bins - 1))
    )
    binned = binned.withColumn(
        "idx", F.when(F.col("x") < edge(F.col("idx")), F.col("idx") - 1).otherwise(F.col("idx"))
    )
    binned = binned.withColumn(
        "idx",
        F.when(
            (F.col("x") >= edge(F.col("idx") + 1)) & (F.col("idx") != bins - 1), F.col("idx") + 1
        ).otherwise(F.col("idx")),
    )
    counts = binned.groupBy("series", (F.col("idx") + 1).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = bounds.select(
        "series", "first_edge", "last_edge", "step",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    ).select(
        "series",
        "bin",
        edge(F.col("bin") - 1).alias("lo"),
        edge(F.col("bin")).alias("hi"),
    )
    return (
        grid.join(counts, ["series", "bin"], "left")
        .select(
            "series",
            F.col("bin").cast("int").alias("bin"),
            "lo",
            "hi",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
