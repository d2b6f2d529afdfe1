"""Box-plot statistics and approximate quartiles per group.

``box_stats`` uses Spark's exact ``percentile`` (linear interpolation at
position ``p * (n - 1)``).  Its buffer holds one count per *distinct* value
of a group, merged map-side, so it suits columns with few distinct values
such as 2-dp rates.  ``approx_quartiles`` uses ``percentile_approx``, whose
sketch is bounded in size whatever the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def box_stats(df: DataFrame, group: str, value: str, whisker: float = 1.5) -> DataFrame:
    """``group, n, q1, median, q3, whisker_lo, whisker_hi, outlier_count``.

    Whiskers reach the most extreme values within ``whisker * IQR`` of the
    quartiles; outliers lie beyond them.  The quartile table has one row per
    group and is joined back (adaptive execution broadcasts it once its real
    size is known) for one more partial aggregate.
    """
    vals = df.select(group, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    quart = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).select(
        group,
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumns(
        {
            "fence_lo": F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")),
            "fence_hi": F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")),
        }
    )
    cond = F.col(f"v.{group}").eqNullSafe(F.col(f"q.{group}"))
    joined = vals.alias("v").join(quart.alias("q"), cond).select(
        F.col(f"q.{group}").alias(group), "v", "n", "q1", "median", "q3", "fence_lo", "fence_hi"
    )
    return joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("fence_lo"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("fence_hi"), F.col("v"))).alias("whisker_hi"),
        F.count_if((F.col("v") < F.col("fence_lo")) | (F.col("v") > F.col("fence_hi")))
        .cast("bigint")
        .alias("outlier_count"),
    )


def approx_quartiles(df: DataFrame, group: str, value: Column, accuracy: int = 10000) -> DataFrame:
    """``group, n, q1, median, q3`` from a bounded quantile sketch.

    The rank error is about ``n / accuracy``; the count ``n`` is exact.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        group,
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
