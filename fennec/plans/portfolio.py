"""Loan-portfolio reports over applications and funded loans.

Two families share aggregation code but keep their own rules:

* The SQL report script (``approval_overview`` ... ``score_bucket_approval``)
  keeps NULL group keys as a group, counts with ``sum(case ...)`` (NULL on an
  empty input) and rounds half away from zero (``round_half_up``).
* The notebook analyses (``approval_split`` ... ``funded_by_state``) drop
  NULL keys, report a fixed list of five tiers, count with ``count_if`` (0 on
  an empty input) and round by scaling and rounding half to even
  (``round_scaled_even``), or by Python's rule where text was formatted.

``A`` is ``auto_applications`` and ``L`` is ``loan_performance``; ``A⋈L`` is
their inner join on ``application_id``.  Both sides grow with the data, so
joins are left to the planner (sort-merge, or a runtime broadcast under
adaptive execution); neither is forced to broadcast.  Money and ratio sums
are exact decimal sums, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.functions.rounding import (
    exact_mean,
    exact_sum,
    lossless,
    round_exact_even,
    round_half_up,
    round_scaled_even,
    sum_of,
)
from fennec.operators.boxstats import approx_quartiles, box_stats
from fennec.operators.histogram import histogram
from fennec.operators.ordered import attach_group_mean, rank_within, running_total
from fennec.plans.policy import DEFAULT_POLICY, LendingPolicy

# Stored tiers of the portfolio, in display order.
PORTFOLIO_TIERS = ("Super Prime", "Prime", "Near Prime", "Subprime", "Deep Subprime")

APPROVED = "Approved"
DECLINED = "Declined"
DEFAULT = "Default"

# Left-closed LTV buckets of the SQL report: (upper bound exclusive, label, ordinal).
LTV_BUCKETS_LEFT = ((0.80, "Under 80%"), (0.90, "80-89%"), (1.00, "90-99%"), (1.10, "100-109%"))
LTV_BUCKET_LEFT_LAST = "110%+"
# Right-closed LTV buckets of the notebook: (lower exclusive, upper inclusive, label).
LTV_BUCKETS_RIGHT = (
    (0.0, 0.80, "<80%"),
    (0.80, 0.90, "80-89%"),
    (0.90, 1.00, "90-99%"),
    (1.00, 1.10, "100-109%"),
    (1.10, 99.0, "110%+"),
)
# Credit-score buckets of the SQL report: (lower bound inclusive, label).
SCORE_BUCKETS = (
    (750, "750-850 (Super Prime)"),
    (680, "680-749 (Prime)"),
    (620, "620-679 (Near Prime)"),
    (550, "550-619 (Subprime)"),
)
SCORE_BUCKET_LAST = "400-549 (Deep Subprime)"


def _flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _sql_count(cond: Column) -> Column:
    return F.sum(_flag(cond)).cast("bigint")


def _sql_rate(cond: Column) -> Column:
    """100 times the rows meeting ``cond``, divided by all rows; multiplied first, so that ties round right."""
    return F.try_divide(F.sum(_flag(cond)) * F.lit(100.0), F.count(F.lit(1)))


def funded(apps: DataFrame, loans: DataFrame) -> DataFrame:
    """``A⋈L``: every loan with its application (inner join).

    An application with two loans gives two rows; a loan without an
    application drops out.
    """
    return loans.join(apps, "application_id", "inner")


def _tier_list(spark: SparkSession, tiers: tuple[str, ...] = PORTFOLIO_TIERS) -> DataFrame:
    return spark.createDataFrame(
        [(name, i) for i, name in enumerate(tiers)], "credit_tier string, tier_order int"
    )


def _on_tier_list(agg: DataFrame, tiers: tuple[str, ...] = PORTFOLIO_TIERS) -> DataFrame:
    """Left join from the fixed tier list, in list order."""
    return (
        _tier_list(agg.sparkSession, tiers)
        .join(agg, "credit_tier", "left")
        .orderBy("tier_order")
        .drop("tier_order")
    )


# ---------------------------------------------------------------- SQL reports


def approval_overview(apps: DataFrame) -> DataFrame:
    """One row: ``total_applications, approved, declined, approval_rate_pct``."""
    d = F.col("decision")
    return apps.agg(
        F.count(F.lit(1)).alias("total_applications"),
        _sql_count(d == APPROVED).alias("approved"),
        _sql_count(d == DECLINED).alias("declined"),
        round_half_up(_sql_rate(d == APPROVED), 1).alias("approval_rate_pct"),
    )


def approved_profile(apps: DataFrame) -> DataFrame:
    """Means over approved rows, each skipping its own NULLs."""
    return apps.where(F.col("decision") == APPROVED).agg(
        round_half_up(F.avg(F.col("credit_score").cast("double")), 0).alias("avg_credit_score"),
        round_half_up(exact_mean("annual_income"), 0).alias("avg_annual_income"),
        round_half_up(exact_mean("loan_amount"), 2).alias("avg_loan_amount"),
        round_half_up(exact_mean("ltv_ratio"), 3).alias("avg_ltv"),
        round_half_up(exact_mean("dti_ratio"), 3).alias("avg_dti"),
        round_half_up(exact_mean("interest_rate"), 2).alias("avg_interest_rate"),
    )


def approval_by_tier(apps: DataFrame) -> DataFrame:
    """Per stored tier: counts, approval rate, mean score and rate."""
    d = F.col("decision")
    return (
        apps.groupBy("credit_tier")
        .agg(
            F.count(F.lit(1)).alias("total_apps"),
            _sql_count(d == APPROVED).alias("approved"),
            _sql_count(d == DECLINED).alias("declined"),
            round_half_up(_sql_rate(d == APPROVED), 1).alias("approval_rate_pct"),
            round_half_up(F.avg(F.col("credit_score").cast("double")), 0).alias("avg_score"),
            round_half_up(exact_mean("interest_rate"), 2).alias("avg_rate_pct"),
        )
        .orderBy(F.col("avg_score").desc())
    )


def tier_risk_exposure(apps: DataFrame) -> DataFrame:
    """Approved rows per stored tier: LTV and DTI means and maxima."""
    return (
        apps.where(F.col("decision") == APPROVED)
        .groupBy("credit_tier")
        .agg(
            round_half_up(exact_mean("ltv_ratio"), 3).alias("avg_ltv"),
            round_half_up(F.max("ltv_ratio"), 3).alias("max_ltv"),
            round_half_up(exact_mean("dti_ratio"), 3).alias("avg_dti"),
            round_half_up(F.max("dti_ratio"), 3).alias("max_dti"),
            F.count(F.lit(1)).alias("approved_loans"),
            F.avg(F.col("credit_score").cast("double")).alias("_mean_score"),
        )
        .orderBy(F.col("_mean_score").desc())
        .drop("_mean_score")
    )


def high_risk_applications(
    apps: DataFrame, ltv_limit: float = 1.10, dti_limit: float = 0.40
) -> DataFrame:
    """Applications with LTV above ``ltv_limit`` and DTI above ``dti_limit``."""
    return (
        apps.where((F.col("ltv_ratio") > ltv_limit) & (F.col("dti_ratio") > dti_limit))
        .orderBy(F.col("ltv_ratio").desc())
        .select(
            "application_id",
            "credit_tier",
            "credit_score",
            round_half_up("ltv_ratio", 3).alias("ltv"),
            round_half_up("dti_ratio", 3).alias("dti"),
            "loan_amount",
            "decision",
        )
    )


def default_by_tier(joined: DataFrame) -> DataFrame:
    """Per stored tier of ``A⋈L``: funded loans, defaults, default rate, means."""
    s = F.col("status")
    return (
        joined.groupBy("credit_tier")
        .agg(
            F.count(F.lit(1)).alias("funded_loans"),
            _sql_count(s == DEFAULT).alias("defaults"),
            round_half_up(_sql_rate(s == DEFAULT), 1).alias("default_rate_pct"),
            round_half_up(F.avg(F.col("credit_score").cast("double")), 0).alias("avg_score"),
            round_half_up(exact_mean("interest_rate"), 2).alias("avg_rate"),
            F.avg(F.col("credit_score").cast("double")).alias("_mean_score"),
        )
        .orderBy(F.col("_mean_score").desc())
        .drop("_mean_score")
    )


def ltv_bucket_left(ltv: Column) -> tuple[Column, Column]:
    """Left-closed bucket label and ordinal; NULL falls in the last bucket."""
    label, order = None, None
    for i, (bound, name) in enumerate(LTV_BUCKETS_LEFT):
        cond = ltv < bound
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return (
        label.otherwise(F.lit(LTV_BUCKET_LEFT_LAST)),
        order.otherwise(F.lit(len(LTV_BUCKETS_LEFT))),
    )


def default_by_ltv(joined: DataFrame) -> DataFrame:
    """Default rate of ``A⋈L`` by left-closed LTV bucket, lowest bucket first."""
    label, order = ltv_bucket_left(F.col("ltv_ratio"))
    s = F.col("status")
    return (
        joined.withColumns({"ltv_bucket": label, "_order": order})
        .groupBy("ltv_bucket", "_order")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            _sql_count(s == DEFAULT).alias("defaults"),
            round_half_up(_sql_rate(s == DEFAULT), 1).alias("default_rate_pct"),
            F.min("ltv_ratio").alias("_min_ltv"),
        )
        .orderBy(F.col("_min_ltv").asc_nulls_last(), "_order")
        .drop("_order", "_min_ltv")
    )


def status_breakdown(loans: DataFrame) -> DataFrame:
    """Per status (NULL a group): count, exposure, mean balance, share of all loans."""
    agg = loans.groupBy("status").agg(
        F.count(F.lit(1)).alias("loan_count"),
        round_half_up(exact_sum("remaining_balance"), 2).alias("total_exposure"),
        round_half_up(exact_mean("remaining_balance"), 2).alias("avg_balance"),
    )
    # The total is taken from the aggregate itself (one row per status), so
    # the table is scanned once.
    total = F.sum("loan_count").over(Window.partitionBy())
    return agg.withColumn(
        "pct_of_portfolio",
        round_half_up(F.col("loan_count") * F.lit(100.0) / total, 1),
    ).orderBy(F.col("loan_count").desc())


def delinquent_loans(joined: DataFrame, min_days: int = 30) -> DataFrame:
    """Loans at least ``min_days`` late or in default, latest first."""
    return (
        joined.where((F.col("days_past_due") >= min_days) | (F.col("status") == DEFAULT))
        .orderBy(F.col("days_past_due").desc())
        .select(
            "loan_id",
            "status",
            "days_past_due",
            "remaining_balance",
            "credit_tier",
            "credit_score",
            "loan_amount",
            round_half_up("ltv_ratio", 3).alias("ltv"),
            round_half_up("dti_ratio", 3).alias("dti"),
            "state",
        )
    )


def _interest_income() -> Column:
    """Exact sum of ``monthly_payment * term_months - loan_amount``."""
    term = F.col("term_months").cast("decimal(10,0)")
    exact = lossless("monthly_payment", "decimal(20,4)") * term - lossless("loan_amount", "decimal(20,4)")
    return sum_of(exact, F.col("monthly_payment") * F.col("term_months") - F.col("loan_amount"))


def projected_interest(joined: DataFrame) -> DataFrame:
    """Per stored tier of ``A⋈L``: loans, projected interest income, mean rate."""
    return (
        joined.groupBy("credit_tier")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            round_half_up(_interest_income(), 2).alias("projected_interest_income"),
            round_half_up(exact_mean("interest_rate"), 2).alias("avg_rate_pct"),
            F.avg(F.col("credit_score").cast("double")).alias("_mean_score"),
        )
        .orderBy(F.col("_mean_score").desc())
        .drop("_mean_score")
    )


def state_distribution(apps: DataFrame) -> DataFrame:
    """Per state (NULL a group): applications, approvals, mean score, funded amount."""
    approved = F.col("decision") == APPROVED
    funded_amount = F.when(approved, F.col("loan_amount")).otherwise(F.lit(0.0))
    return (
        apps.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("total_apps"),
            _sql_count(approved).alias("approved"),
            round_half_up(F.avg(F.col("credit_score").cast("double")), 0).alias("avg_score"),
            round_half_up(exact_sum(funded_amount), 2).alias("total_funded"),
        )
        .orderBy(F.col("total_funded").desc())
    )


def loan_rank_in_tier(apps: DataFrame) -> DataFrame:
    """Approved rows ranked by amount within their stored tier, with the tier mean.

    Neither the rank nor the mean uses a window over a whole tier.  Equal ranks
    are ordered by application, so a very common amount is sorted in parts.
    """
    approved = apps.where(F.col("decision") == APPROVED).select(
        "application_id", "credit_tier", "loan_amount", "credit_score"
    )
    ranked = rank_within(approved, "credit_tier", "loan_amount", "rank_in_tier")
    with_mean = attach_group_mean(ranked, "credit_tier", "loan_amount", "_tier_mean", over=approved)
    return with_mean.select(
        "application_id",
        "credit_tier",
        "loan_amount",
        "credit_score",
        "rank_in_tier",
        round_half_up("_tier_mean", 2).alias("tier_avg_loan"),
    ).orderBy(F.col("credit_tier").asc_nulls_first(), "rank_in_tier", "application_id")


def running_funded_total(joined: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Cumulative funded amount of ``A⋈L`` in ``(funded_date, loan_id)`` order."""
    rows = joined.select("funded_date", "loan_id", "loan_amount")
    totals = running_total(
        rows, ["funded_date", "loan_id"], "loan_amount", "_running", 2, num_partitions
    )
    return totals.select(
        "funded_date",
        "loan_id",
        round_half_up("loan_amount", 2).alias("loan_amount"),
        round_half_up("_running", 2).alias("running_portfolio_total"),
    ).orderBy(F.col("funded_date").asc_nulls_first(), F.col("loan_id").asc_nulls_first())


def above_average_ltv(apps: DataFrame, joined: DataFrame) -> DataFrame:
    """Funded loans whose LTV exceeds the mean LTV of approved applications.

    The mean is an uncorrelated scalar subquery over the applications, run
    once by the planner and used as a constant in the filter.
    """
    mean = apps.where(F.col("decision") == APPROVED).agg(exact_mean("ltv_ratio")).scalar()
    return (
        joined.where(F.col("ltv_ratio") > mean)
        .orderBy(F.col("ltv_ratio").desc())
        .select(
            "loan_id",
            "credit_tier",
            "credit_score",
            round_half_up("ltv_ratio", 3).alias("ltv"),
            round_half_up("loan_amount", 2).alias("loan_amount"),
            "status",
        )
    )


def score_bucket(score: Column) -> tuple[Column, Column]:
    """Report score bucket label and its lower bound; NULL falls in the last."""
    label, low = None, None
    for bound, name in SCORE_BUCKETS:
        cond = score >= bound
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        low = F.when(cond, F.lit(bound)) if low is None else low.when(cond, F.lit(bound))
    return label.otherwise(F.lit(SCORE_BUCKET_LAST)), low.otherwise(F.lit(0))


def score_bucket_approval(apps: DataFrame) -> DataFrame:
    """Per score bucket: total, approvals, approval rate and mean rate."""
    label, low = score_bucket(F.col("credit_score"))
    d = F.col("decision")
    return (
        apps.withColumns({"score_bucket": label, "_low": low})
        .groupBy("score_bucket", "_low")
        .agg(
            F.count(F.lit(1)).alias("total"),
            _sql_count(d == APPROVED).alias("approved"),
            round_half_up(_sql_rate(d == APPROVED), 1).alias("approval_pct"),
            round_half_up(exact_mean("interest_rate"), 2).alias("avg_rate"),
        )
        .orderBy(F.col("_low").desc())
        .drop("_low")
    )


def tier_portfolio_summary(apps: DataFrame, loans: DataFrame) -> DataFrame:
    """One scorecard row per stored tier (NULL a group).

    Application counts and funded-loan figures are two partial aggregates
    keyed by tier, joined on a NULL-safe key; the join sides have one row
    per tier.
    """
    d = F.col("decision")
    app_side = apps.groupBy("credit_tier").agg(
        F.count(F.lit(1)).alias("applications"),
        _sql_count(d == APPROVED).alias("approved"),
        round_half_up(_sql_rate(d == APPROVED), 1).alias("approval_rate_pct"),
    )
    s = F.col("status")
    loan_side = (
        funded(apps.select("application_id", "credit_tier", "term_months", "loan_amount"), loans)
        .groupBy(F.col("credit_tier").alias("_tier"))
        .agg(
            F.count(F.lit(1)).alias("_funded"),
            _sql_count(s == DEFAULT).alias("_defaults"),
            round_half_up(_sql_rate(s == DEFAULT), 1).alias("default_rate_pct"),
            round_half_up(_interest_income(), 2).alias("projected_interest_income"),
        )
    )
    return app_side.join(
        loan_side, F.col("credit_tier").eqNullSafe(F.col("_tier")), "left"
    ).select(
        "credit_tier",
        "applications",
        "approved",
        "approval_rate_pct",
        F.coalesce(F.col("_funded"), F.lit(0)).cast("bigint").alias("funded_loans"),
        F.coalesce(F.col("_defaults"), F.lit(0)).cast("bigint").alias("defaults"),
        "default_rate_pct",
        "projected_interest_income",
    )


def tier_label_audit(apps: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Count each (stored tier, policy tier) pair, NULLs included as values."""
    policy_tier = policy.tier_field(F.col("credit_score"), "name")
    return (
        apps.withColumn("policy_tier", policy_tier)
        .groupBy("credit_tier", "policy_tier")
        .agg(F.count(F.lit(1)).alias("applications"))
        .withColumn(
            "matches",
            F.coalesce(F.col("credit_tier") == F.col("policy_tier"), F.lit(False)),
        )
        .select("credit_tier", "policy_tier", "matches", "applications")
    )


def tier_migration(apps: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Applications per month, stored tier and policy tier, NULLs included as values."""
    month = F.date_format("application_date", "yyyy-MM").alias("month")
    policy_tier = policy.tier_field(F.col("credit_score"), "name").alias("policy_tier")
    return apps.groupBy(month, "credit_tier", policy_tier).agg(F.count(F.lit(1)).alias("applications"))


# ---------------------------------------------------------- notebook analyses


def approval_split(apps: DataFrame) -> DataFrame:
    """One row: total, approved, not approved, and their shares (Python rounding)."""
    agg = apps.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("decision") == APPROVED).cast("bigint").alias("approved"),
    ).withColumn("declined", F.col("total") - F.col("approved"))
    def share(c: str) -> Column:
        return round_exact_even(F.try_divide(F.col(c) * F.lit(100.0), F.col("total")), 1)

    return agg.select(
        "total", "approved", "declined",
        share("approved").alias("approved_pct"),
        share("declined").alias("declined_pct"),
    )


def tier_stats(apps: DataFrame) -> DataFrame:
    """The five named tiers in order: totals, approvals, rate, mean score and rate."""
    agg = apps.where(F.col("credit_tier").isin(*PORTFOLIO_TIERS)).groupBy("credit_tier").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("decision") == APPROVED).cast("bigint").alias("approved"),
        F.avg(F.col("credit_score").cast("double")).alias("_score"),
        exact_mean("interest_rate").alias("_rate"),
    ).select(
        "credit_tier",
        "total",
        "approved",
        round_scaled_even(F.col("approved") * F.lit(100.0) / F.col("total"), 2).alias("approval_pct"),
        round_scaled_even("_score", 2).alias("avg_score"),
        round_scaled_even("_rate", 2).alias("avg_rate"),
    )
    return _on_tier_list(agg)


def rate_boxplot(apps: DataFrame) -> DataFrame:
    """Box statistics of approved rates per named tier (exact percentiles)."""
    rows = apps.where(
        (F.col("decision") == APPROVED)
        & F.col("interest_rate").isNotNull()
        & F.col("credit_tier").isin(*PORTFOLIO_TIERS)
    )
    return box_stats(rows, "credit_tier", "interest_rate").select(
        "credit_tier", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outlier_count"
    )


def approx_rate_quartiles(apps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of approved rates per stored tier (NULL a group)."""
    rows = apps.where((F.col("decision") == APPROVED) & F.col("interest_rate").isNotNull())
    return approx_quartiles(rows, "credit_tier", F.col("interest_rate"), accuracy)


def tier_default_stats(joined: DataFrame) -> DataFrame:
    """Funded loans, defaults and default rate on the five named tiers."""
    agg = joined.where(F.col("credit_tier").isin(*PORTFOLIO_TIERS)).groupBy("credit_tier").agg(
        F.count(F.lit(1)).alias("funded_loans"),
        F.count_if(F.col("status") == DEFAULT).cast("bigint").alias("defaults"),
    ).withColumn(
        "default_rate_pct",
        round_scaled_even(
            F.col("defaults") * F.lit(100.0) / F.col("funded_loans"), 2
        ),
    )
    return _on_tier_list(agg)


def status_summary(loans: DataFrame) -> DataFrame:
    """Per known status: count, total balance and share of known-status loans."""
    agg = loans.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(exact_sum("remaining_balance"), F.lit(0.0)).alias("_balance"),
    )
    total = F.sum("count").over(Window.partitionBy())
    return agg.select(
        "status",
        "count",
        round_scaled_even("_balance", 2).alias("total_balance"),
        round_scaled_even(F.col("count") * F.lit(100.0) / total, 2).alias("pct"),
    ).orderBy(F.col("count").desc())


def ltv_bucket_right(ltv: Column) -> tuple[Column, Column]:
    """Right-closed bucket label and ordinal; values outside every bucket are NULL."""
    label, order = None, None
    for i, (lo, hi, name) in enumerate(LTV_BUCKETS_RIGHT):
        cond = (ltv > lo) & (ltv <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return label, order


def ltv_risk(joined: DataFrame) -> DataFrame:
    """Default rate of ``A⋈L`` by right-closed LTV bucket; empty buckets omitted."""
    label, order = ltv_bucket_right(F.col("ltv_ratio"))
    return (
        joined.withColumns({"ltv_bucket": label, "_order": order})
        .where(F.col("ltv_bucket").isNotNull())
        .groupBy("ltv_bucket", "_order")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("status") == DEFAULT).cast("bigint").alias("defaults"),
        )
        .withColumn(
            "default_rate_pct",
            round_scaled_even(F.col("defaults") * F.lit(100.0) / F.col("loans"), 2),
        )
        .orderBy("_order")
        .drop("_order")
    )


def monthly_applications(apps: DataFrame) -> DataFrame:
    """Month x decision counts, zero-filled across decisions present.

    Each month present is expanded over the set of decision values present
    (a small scalar subquery) and left-joined to the counts, so a month x
    decision pair without applications reads 0.
    """
    rows = apps.where(F.col("decision").isNotNull() & F.col("application_date").isNotNull()).select(
        F.date_format("application_date", "yyyy-MM").alias("month"), "decision"
    )
    counts = rows.groupBy("month", "decision").agg(F.count(F.lit(1)).alias("_n"))
    decisions = counts.agg(F.array_sort(F.collect_set("decision"))).scalar()
    grid = counts.select("month").distinct().select("month", F.explode(decisions).alias("decision"))
    return (
        grid.join(counts, ["month", "decision"], "left")
        .select("month", "decision", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("applications"))
        .orderBy("month", "decision")
    )


def score_histogram(apps: DataFrame, bins: int = 20) -> DataFrame:
    """Credit-score histogram for approved versus declined applications."""
    d = F.col("decision")
    series = F.when(d == APPROVED, F.lit("approved")).when(d == DECLINED, F.lit("declined"))
    return histogram(apps, series, F.col("credit_score"), bins).orderBy("series", "bin")


def funded_by_state(apps: DataFrame) -> DataFrame:
    """Approved loans and amount per known state, smallest total first."""
    return (
        apps.where((F.col("decision") == APPROVED) & F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("funded_loans"),
            exact_sum("loan_amount").alias("total_funded"),
        )
        .orderBy("total_funded")
    )
