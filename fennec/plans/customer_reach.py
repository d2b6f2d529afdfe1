"""Distinct customers over any range of days, from summaries that are stored once.

A summary is a sketch of the customers of one country and day.  Sketches of several
days merge into one, so later questions never read order lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 cells per sketch: a standard error of 0.8%, and small sketches are exact.
SKETCH_BITS = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """A sketch of the different customers per ``country`` and ``day``; lines without a date are left out."""
    dated = orders.where(F.col("order_date").isNotNull())
    return dated.groupBy("country", F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_name", SKETCH_BITS).alias("customers"))


def customers_between(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``country``, ``first_day``, ``last_day`` and any labels) with ``active_customers``, about the number of different ones.

    The join holds a country's days against its ranges, both few however many lines there are.
    """
    days = summaries.withColumnRenamed("country", "_country")
    within = (F.col("country") == F.col("_country")) & F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = ranges.join(days, within, "left").groupBy(*ranges.columns).agg(F.hll_union_agg("customers").alias("_all"), F.count("customers").alias("_days"))
    return merged.select(*ranges.columns, F.when(F.col("_days") > 0, F.hll_sketch_estimate("_all")).otherwise(0).cast("bigint").alias("active_customers"))


def customer_reach(summaries: DataFrame, days: int = 365) -> DataFrame:
    """Customers of the ``days`` up to the end of each month, from a country's first to its last month with an order."""
    spans = summaries.groupBy("country").agg(F.trunc(F.min("day"), "month").alias("_first"), F.trunc(F.max("day"), "month").alias("_last"))
    months = spans.select("country", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("_month"))
    last = F.last_day("_month")
    ranges = months.select("country", F.date_format("_month", "yyyy-MM").alias("month"), F.date_sub(last, days - 1).alias("first_day"), last.alias("last_day"))
    return customers_between(summaries, ranges).select("country", "month", "active_customers")
