"""How far the profile of loan applicants has moved from a base period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.operators.ordered import rank_within
from fennec.plans.decisions import submission_month
from fennec.plans.underwriting import distinct_requests

CHARACTERISTICS = ("credit_score", "annual_income", "existing_monthly_debt", "loan_amount_requested", "vehicle_value")
BINS = 10
LEAST_SHARE = 0.0001


def baseline_cuts(values: DataFrame) -> DataFrame:
    """Nine cuts per ``characteristic``: the d-th is the lowest value that d tenths of all values don't exceed.

    Values are ranked by counts per distinct value, so no task sorts a whole characteristic.
    """
    sizes = values.groupBy("characteristic").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(values, "characteristic", "value", "_rank").join(F.broadcast(sizes), "characteristic")
    reached = (F.col("_n") - F.col("_rank") + 1) * BINS  # rows that don't exceed the value, in parts of all
    return ranked.groupBy("characteristic").agg(F.array(*(F.min(F.when(reached >= d * F.col("_n"), F.col("value"))) for d in range(1, BINS))).alias("cuts"))


def applicant_drift(requests: DataFrame, baseline_end: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Population stability index of each characteristic per month, against requests before ``baseline_end`` (UTC).

    Values fall into ten bins of the base period, and missing values into one of their
    own.  The index is 0 for equal shares; above 0.25 is commonly read as a real change.
    """
    since = int(baseline_end.replace(tzinfo=dt.UTC).timestamp() * 1_000_000)
    given = distinct_requests(requests.select("request_id", "submitted_at", *CHARACTERISTICS))
    rows = F.array(*(F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("double").alias("value")) for c in CHARACTERISTICS))
    later = F.when(F.unix_micros("submitted_at") >= since, submission_month()).alias("month")
    spread = given.where("submitted_at is not null").select(later, F.inline(rows))
    cuts = baseline_cuts(spread.where("month is null and value is not null").select("characteristic", "value"))

    passed = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    place = F.when(F.col("value").isNull(), BINS).otherwise(passed)
    binned = spread.join(F.broadcast(cuts), "characteristic").withColumn("_bin", place)
    counts = binned.groupBy("characteristic", "month").agg(F.count(F.lit(1)).alias("requests"), F.array(*(F.count_if(F.col("_bin") == k) for k in range(BINS + 1))).alias("_bins"))
    base = counts.where("month is null").select("characteristic", F.col("requests").alias("_all"), F.col("_bins").alias("_base"))
    joined = counts.where("month is not null").join(F.broadcast(base), "characteristic")

    def share(count: Column, of: str) -> Column:
        return F.greatest(count / F.col(of), F.lit(LEAST_SHARE))

    terms = F.zip_with("_bins", "_base", lambda a, b: (share(a, "requests") - share(b, "_all")) * F.log(share(a, "requests") / share(b, "_all")))
    return joined.select("characteristic", "month", "requests", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("psi"))
