"""Analytics over a batch of underwriting decisions.

``decision_facts`` flattens the underwriting working table into one fact
row per request; the reports read those facts.  "Approved" here covers both
``APPROVE`` and ``CONDITIONAL APPROVE``.  The rate card and the APR table
read only the policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.functions.rounding import exact_mean, exact_sum, round_exact_even, round_scaled_even
from fennec.operators.histogram import histogram
from fennec.plans.policy import DEFAULT_POLICY, LendingPolicy
from fennec.plans.underwriting import APPROVE, CONDITIONAL, DECLINE

APPROVALS = (APPROVE, CONDITIONAL)


def rate_card(
    spark: SparkSession,
    policy: LendingPolicy = DEFAULT_POLICY,
    terms: tuple[int, ...] = (36, 48, 60, 72),
) -> DataFrame:
    """Tier x term grid of base + tier + term premium, in percent (2 dp).

    One row per tier in policy order, one ``{term}mo`` column per term.
    """
    premiums = dict(policy.term_premiums)
    rows = [
        (t.name, i, term, policy.base_rate + t.premium + premiums.get(term, policy.other_term_premium))
        for i, t in enumerate(policy.tiers)
        for term in terms
    ]
    grid = spark.createDataFrame(rows, "tier string, tier_order int, term int, rate double")
    return (
        grid.groupBy("tier", "tier_order")
        .pivot("term", list(terms))
        .agg(F.first(round_exact_even(F.col("rate") * F.lit(100.0), 2)))
        .orderBy("tier_order")
        .select("tier", *[F.col(str(t)).alias(f"{t}mo") for t in terms])
    )


def apr_by_tier(
    spark: SparkSession, policy: LendingPolicy = DEFAULT_POLICY, term: int = 60
) -> DataFrame:
    """Percentage rate per tier for one term, without LTV or age premiums."""
    premium = dict(policy.term_premiums).get(term, policy.other_term_premium)
    rows = [(t.name, i, policy.base_rate + t.premium + premium) for i, t in enumerate(policy.tiers)]
    df = spark.createDataFrame(rows, "tier string, tier_order int, rate double")
    return df.orderBy("tier_order").select(
        "tier", round_exact_even(F.col("rate") * F.lit(100.0), 2).alias("apr_pct")
    )


def decision_facts(evaluated: DataFrame) -> DataFrame:
    """One fact row per request from ``underwriting.evaluate``'s output."""
    tier = F.when(~F.col("rule").isin("no_score", "hard"), F.col("credit_tier"))
    return evaluated.select(
        "request_id",
        "credit_score",
        F.col("annual_income").alias("income"),
        F.col("existing_monthly_debt").alias("existing_debt"),
        "vehicle_value",
        F.col("loan_amount_requested").alias("loan_requested"),
        "vehicle_year",
        F.col("term").cast("int").alias("term"),
        F.coalesce(tier, F.lit("N/A")).alias("tier"),
        "decision",
        F.col("rate_4dp").alias("rate"),
        F.col("ltv_3dp").alias("ltv"),
        F.col("back_end_dti_3dp").alias("dti"),
        "monthly_payment",
        "approved_amount",
    )


def decision_mix(facts: DataFrame) -> DataFrame:
    """Count and share (1 dp) per non-NULL decision, largest first."""
    counts = facts.where(F.col("decision").isNotNull()).groupBy("decision").agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn(
        "pct", round_exact_even(F.col("count") * F.lit(100.0) / total, 1)
    ).orderBy(F.col("count").desc(), "decision")


def _tier_list(spark: SparkSession, policy: LendingPolicy) -> DataFrame:
    return spark.createDataFrame(
        [(name, i) for i, name in enumerate(policy.tier_names)], "credit_tier string, tier_order int"
    )


def tier_decision_matrix(facts: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Policy tier x decision counts; a tier with no rows has NULLs."""
    d = F.col("decision")
    agg = facts.groupBy(F.col("tier").alias("credit_tier")).agg(
        F.count_if(d == APPROVE).cast("bigint").alias("approve"),
        F.count_if(d == CONDITIONAL).cast("bigint").alias("conditional_approve"),
        F.count_if(d == DECLINE).cast("bigint").alias("decline"),
    )
    return (
        _tier_list(facts.sparkSession, policy)
        .join(agg, "credit_tier", "left")
        .orderBy("tier_order")
        .drop("tier_order")
    )


def _series() -> Column:
    d = F.col("decision")
    return F.when(d.isin(*APPROVALS), F.lit("approved")).when(d == DECLINE, F.lit("declined"))


def dti_histogram(facts: DataFrame, bins: int = 25) -> DataFrame:
    """Histogram of ``dti * 100`` for approved versus declined requests."""
    return histogram(facts, _series(), F.col("dti") * F.lit(100.0), bins).orderBy("series", "bin")


def ltv_histogram(facts: DataFrame, bins: int = 25) -> DataFrame:
    """Histogram of ``ltv * 100`` for approved versus declined requests."""
    return histogram(facts, _series(), F.col("ltv") * F.lit(100.0), bins).orderBy("series", "bin")


def rate_vs_score(facts: DataFrame) -> DataFrame:
    """``credit_score`` against ``rate * 100`` for every priced request."""
    return facts.where(F.col("rate").isNotNull()).select(
        "request_id", "credit_score", (F.col("rate") * F.lit(100.0)).alias("rate_pct")
    )


def tier_summary(facts: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per policy tier: requests, approvals, approval rate, mean rate, DTI, LTV in percent."""
    agg = facts.groupBy(F.col("tier").alias("credit_tier")).agg(
        F.count("credit_score").alias("applications"),
        F.count_if(F.col("decision").isin(*APPROVALS)).cast("bigint").alias("approvals"),
        exact_mean("rate", 6).alias("_rate"),
        exact_mean("dti", 6).alias("_dti"),
        exact_mean("ltv", 6).alias("_ltv"),
    ).select(
        "credit_tier",
        "applications",
        "approvals",
        round_scaled_even(
            F.try_divide(F.col("approvals").cast("double"), F.col("applications").cast("double"))
            * F.lit(100.0),
            1,
        ).alias("approval_rate"),
        round_scaled_even(F.col("_rate") * F.lit(100.0), 2).alias("avg_rate"),
        round_scaled_even(F.col("_dti") * F.lit(100.0), 2).alias("avg_dti"),
        round_scaled_even(F.col("_ltv") * F.lit(100.0), 2).alias("avg_ltv"),
    )
    return (
        _tier_list(facts.sparkSession, policy)
        .join(agg, "credit_tier", "left")
        .orderBy("tier_order")
        .drop("tier_order")
    )


def submission_month() -> Column:
    """The UTC month of ``submitted_at``, whatever the session's time zone."""
    day = F.floor(F.unix_seconds("submitted_at") / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def approval_rate_by_channel_month(evaluated: DataFrame) -> DataFrame:
    """Requests, approvals and declines per intake channel and submission month."""
    decision = F.col("decision")
    counts = evaluated.groupBy("channel", submission_month().alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(decision.isin(*APPROVALS)).alias("approvals"),
        F.count_if(decision == DECLINE).alias("declines"),
    )
    return counts.withColumn("approval_rate_pct", F.try_divide(F.col("approvals") * F.lit(100.0), F.col("approvals") + F.col("declines")))


def late_arrival_report(evaluated: DataFrame) -> DataFrame:
    """Requests received more than 24 hours after submission, with their decisions."""
    late = F.unix_micros("received_at") - F.unix_micros("submitted_at") > 86_400_000_000
    decision = F.col("decision")
    return evaluated.where(late).groupBy("channel", submission_month().alias("month")).agg(
        F.count(F.lit(1)).alias("late_requests"),
        F.count_if(decision == APPROVE).alias("approve"),
        F.count_if(decision == CONDITIONAL).alias("conditional_approve"),
        F.count_if(decision == DECLINE).alias("decline"),
        F.count_if(decision.isNull()).alias("undecided"),
    )


def policy_change_impact(first: DataFrame, second: DataFrame) -> DataFrame:
    """How decisions and approved amounts move between two decision records of the same requests."""
    new = second.select("request_id", F.col("decision").alias("new_decision"), F.col("approved_amount").alias("_new"))
    joined = first.withColumnRenamed("decision", "old_decision").join(new.withColumnRenamed("request_id", "_id"), F.col("request_id").eqNullSafe(F.col("_id")))
    return joined.groupBy("credit_tier", "old_decision", "new_decision").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(exact_sum("approved_amount"), F.lit(0.0)).alias("old_approved_amount"),
        F.coalesce(exact_sum("_new"), F.lit(0.0)).alias("new_approved_amount"),
    )
