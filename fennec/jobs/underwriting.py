"""Underwriting jobs over ``credit_requests``, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the source tables.  ``as_of`` is the
pricing date (vehicle age); it defaults to 2025-01-01 so that reruns of a
report reproduce, and ``None`` means today.  Jobs that write do so under
the session's shared folder (``fennec.session.run_dir``) and return the
table as read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.plans import applicants, drift
from fennec.plans import decisions as D
from fennec.plans import memos as M
from fennec.plans import review as R
from fennec.plans import underwriting as U
from fennec.plans.curation import request_validation as _request_validation
from fennec.session import run_dir
from fennec.sources.io import load, write_report

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "credit_requests")


def _decided(spark: SparkSession, base_dir: str, as_of: dt.date | str | None) -> DataFrame:
    """Every request with all columns of its decision, computed when read."""
    return U.evaluate(_requests(spark, base_dir), as_of=as_of)


def _settled(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns (default: all), with later filters kept above the formulas that they come from.

    Spark would else push a filter on ``decision`` and the like into the decision rules, where each
    filtered column repeats the whole formula.  A filter never moves below the generator used here.
    """
    return df.select(F.inline(F.array(F.struct(*(columns or df.columns)))))


def assign_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = U.distinct_requests(_requests(spark, base_dir))
    return U.assign_tiers(reqs).select(
        "request_id", "credit_score", "credit_tier", "tier_premium", "max_dti", "max_ltv"
    )


def _priced_rows(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    reqs = U.distinct_requests(_requests(spark, base_dir))
    return U.priced(reqs, as_of=as_of).where(
        (F.col("credit_score") >= U.DEFAULT_POLICY.hard_decline_score)
        & F.col("credit_tier").isNotNull()
    )


def price_loans(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _priced_rows(spark, base_dir, as_of).select(
        "request_id", "term", "term_premium", "ltv_premium", "age_premium", "rate"
    )


def loan_payments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _priced_rows(spark, base_dir, as_of).where(F.col("rate").isNotNull()).select(
        "request_id",
        F.col("loan_amount_requested").alias("principal"),
        "rate",
        "term",
        "proposed_payment",
    )


def income_capacity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _priced_rows(spark, base_dir, as_of).where(F.col("rate").isNotNull()).select(
        "request_id", "gross_monthly_income", "max_loan_by_income"
    )


def risk_ratios(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _priced_rows(spark, base_dir, as_of).where(F.col("rate").isNotNull()).select(
        "request_id", "gross_monthly_income", "ltv", "back_end_dti"
    )


def policy_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The breach messages of every request with a score; nothing is written."""
    scored = U.distinct_requests(_requests(spark, base_dir)).where(F.col("credit_score").isNotNull())
    return U.policy_flags(U.priced(scored, as_of=as_of)).select("request_id", "flags", F.col("flag_count").cast("int"))


def counter_offers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counter offers for requests that only breach loan-to-value; nothing is written."""
    flagged = U.policy_flags(U.priced(U.distinct_requests(_requests(spark, base_dir)), as_of=as_of))
    return (
        U.counter_offers(flagged)
        .where(F.col("only_ltv_breach"))
        .select("request_id", "counter_amount", "viable", "counter_payment", "difference")
    )


def underwrite_applications(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write one decision record per distinct request to the decisions table.

    Each run writes a table of its own, so a rerun after a stop has exactly one
    row per request_id and leaves earlier results readable.
    """
    path = run_dir(spark, "decisions", base_dir)
    write_report(U.decision_record(_decided(spark, base_dir, as_of)), path)
    return spark.read.parquet(path)


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined request_ids with their problems."""
    path = run_dir(spark, "request_quarantine", base_dir)
    write_report(_request_validation(_requests(spark, base_dir)), path)
    return spark.read.parquet(path)


def decision_facts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the decision fact table that the decision reports read."""
    path = run_dir(spark, "decision_facts", base_dir)
    write_report(D.decision_facts(_decided(spark, base_dir, as_of)), path)
    return spark.read.parquet(path)


def _facts(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Columns of the decision facts, computed when a report reads them; nothing is written."""
    return _settled(D.decision_facts(_decided(spark, base_dir, DEFAULT_AS_OF)), *columns)


def decision_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.decision_mix(_facts(spark, base_dir, "decision"))


def tier_decision_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.tier_decision_matrix(_facts(spark, base_dir, "tier", "decision"))


def dti_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dti_histogram(_facts(spark, base_dir, "decision", "dti"))


def ltv_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.ltv_histogram(_facts(spark, base_dir, "decision", "ltv"))


def rate_vs_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.rate_vs_score(_facts(spark, base_dir, "request_id", "credit_score", "rate"))


def tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.tier_summary(_facts(spark, base_dir, "tier", "credit_score", "decision", "rate", "dti", "ltv"))


def _reviewed(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    return R.review(_settled(_decided(spark, base_dir, as_of)))


def manual_review_batch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write review rows and one review memo per reviewed request.

    The reviewed set is written once as a working table; the review rows and
    the memo texts are both projected from it, so underwriting runs once.
    """
    root = run_dir(spark, "manual_review", base_dir)
    work = f"{root}/reviewed"
    write_report(_reviewed(spark, base_dir, as_of), work)
    reviewed = spark.read.parquet(work)
    write_report(
        reviewed.select("request_id", "strengths", "concerns", "scorecard", "recommendation"),
        f"{root}/reviews",
    )
    write_report(M.review_memo(reviewed, as_of).select("memo"), f"{root}/memos", fmt="text")
    return spark.read.parquet(f"{root}/reviews")


def review_checklist(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.review_checklist(R.reviewed(_settled(_decided(spark, base_dir, as_of))))


def review_memos(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return M.review_memo(_reviewed(spark, base_dir, as_of), as_of)


def credit_memo_batch(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Render a credit memo per decided request and write the memos as text files."""
    root = run_dir(spark, "credit_memos", base_dir)
    memos = M.credit_memo(_settled(_decided(spark, base_dir, as_of)), as_of)
    write_report(memos, f"{root}/table")
    table = spark.read.parquet(f"{root}/table")
    write_report(table.select("memo"), f"{root}/text", fmt="text")
    return table


def approval_rate_by_channel_month(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return D.approval_rate_by_channel_month(_decided(spark, base_dir, as_of))


def late_arrival_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return D.late_arrival_report(_decided(spark, base_dir, as_of))


def policy_change_impact(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, new_base_rate: float = 0.065) -> DataFrame:
    """Decide every request under the present and a changed base rate, and compare."""
    changed = replace(U.DEFAULT_POLICY, base_rate=new_base_rate)
    requests = _requests(spark, base_dir)
    return D.policy_change_impact(*(U.underwrite(requests, policy, as_of) for policy in (U.DEFAULT_POLICY, changed)))


def repeat_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the requests of one person under different spellings; the runs of requests are written once."""
    root, requests = run_dir(spark, "repeat_applicants", base_dir), _requests(spark, base_dir)
    write_report(applicants.request_runs(requests), f"{root}/runs")
    return applicants.repeat_applicants(requests, spark.read.parquet(f"{root}/runs"), f"{root}/components")


def applicant_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.applicant_drift(_requests(spark, base_dir))
