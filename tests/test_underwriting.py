"""Underwriting decisions on small tables made up for the tests, and laws that hold for every request."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fennec.jobs import underwriting
from fennec.plans import underwriting as U
from fennec.sources.schemas import CREDIT_REQUESTS

AS_OF = "2025-01-01"
SEEN = dt.datetime(2024, 3, 9, 8, 30)
USUAL = {
    "credit_score": 700, "annual_income": 90000.0, "existing_monthly_debt": 500.0, "loan_amount_requested": 18000.0,
    "vehicle_value": 20000.0, "vehicle_year": 2022, "term_months": 48, "months_at_job": 30, "previous_repo": False,
    "income_type": "W2", "channel": "web", "submitted_at": SEEN, "received_at": SEEN, "applicant_name": "A. Person",
}


COUNTER = {"vehicle_value": 15500.0, "loan_amount_requested": 20000.0}
UNUSABLE = [
    *({c: v} for c in ("annual_income", "vehicle_value") for v in (None, 0.0)),
    *({c: None} for c in ("existing_monthly_debt", "loan_amount_requested", "vehicle_year", "credit_score")),
    {"term_months": 0},
]


@pytest.fixture(scope="module")
def decided(spark, tmp_path_factory):
    """Requests 0 to 3 and, from 10 on, one per unusable input; each differs from the usual one as given."""
    changes = dict(enumerate([{}, {"credit_score": 499}, COUNTER, {"vehicle_value": 8000.0}])) | dict(enumerate(UNUSABLE, 10))
    rows = [tuple((USUAL | {"request_id": i} | change).get(f.name) for f in CREDIT_REQUESTS) for i, change in changes.items()]
    path = str(tmp_path_factory.mktemp("decided") / "requests")
    U.evaluate(spark.createDataFrame(rows, CREDIT_REQUESTS), as_of=AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def test_decisions(decided):
    usual, low, counter, not_viable = U.decision_record(decided.where("request_id < 10")).orderBy("request_id").collect()
    assert (usual.decision, usual.credit_tier, usual.rate, usual.ltv) == ("APPROVE", "Prime", 0.0825, 0.9)
    assert usual.approved_amount == 18000.0 and usual.monthly_payment == usual.proposed_payment
    # 48 payments at this rate are worth the loan today
    assert sum(usual.proposed_payment / (1 + 0.0825 / 12) ** k for k in range(1, 49)) == pytest.approx(18000, abs=0.3)
    assert low.decision == "DECLINE" and low.rate is None and "499" in low.decline_reason
    assert (counter.decision, counter.approved_amount) == ("CONDITIONAL APPROVE", 15500 * 1.2)
    assert not_viable.decision == "DECLINE"


def test_payment_on_the_income_cap_is_its_share_of_income(spark, sf0001):
    rows = underwriting.price_loans(spark, sf0001).join(underwriting.income_capacity(spark, sf0001), "request_id")
    month = F.col("rate") / 12
    payment = F.col("max_loan_by_income") * month / (1 - F.pow(1 + month, -F.col("term")))
    wrong = rows.where(F.abs(payment - 0.15 * F.col("gross_monthly_income")) > 1e-6 * (1 + F.abs(payment)))
    assert rows.count() and wrong.isEmpty()


def test_results_outlive_later_runs(spark, sf0001):
    first = underwriting.underwrite_applications(spark, sf0001)
    underwriting.policy_flags(spark, sf0001).count()
    second = underwriting.underwrite_applications(spark, sf0001, "2035-01-01")
    assert first.count() == second.count() == first.select("request_id").distinct().count()
