"""Servicing, decision and risk reports against worked values and their own laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fennec.jobs import portfolio, underwriting
from fennec.plans import sales, servicing


def test_cash_flow_of_two_loans(spark):
    rows = [
        (1, 10, dt.date(2024, 1, 31), 1200.0, 12.0, 2),
        (2, 11, dt.date(2024, 1, 5), 300.0, 0.0, 3),
        (3, 12, dt.date(2024, 1, 5), 500.0, None, 3),
        (4, 13, dt.date(2024, 1, 5), 500.0, 5.0, 0),
    ]
    joined = spark.createDataFrame(rows, "loan_id long, application_id long, funded_date date, loan_amount double, interest_rate double, term_months int")
    got = {r.month: r for r in servicing.scheduled_cash_flow(joined).collect()}
    assert {m: r.payments for m, r in got.items()} == {"2024-02": 2, "2024-03": 2, "2024-04": 1}
    assert got["2024-02"].interest == pytest.approx(12.0)
    assert got["2024-04"].scheduled_payment == pytest.approx(100.0)
    assert sum(r.principal for r in got.values()) == pytest.approx(1500.0)
    assert {r.loan_id for r in servicing.unscheduled_loans(joined).collect()} == {3, 4}


def test_rejected_reports_have_a_reason(spark):
    loans = spark.createDataFrame([(1, dt.date(2024, 2, 20))], "loan_id long, funded_date date")
    day = dt.date(2024, 2, 1)
    reports = [(1, day, "Current", 0), (1, day, "Current", 0), (1, dt.date(2024, 1, 31), "Current", 0), (2, day, None, None)]
    reports += [(1, dt.date(2024, 3, 31), "Current", None), (1, dt.date(2024, 3, 31), "Default", None)]
    history = spark.createDataFrame(reports, "loan_id long, as_of_date date, status string, days_past_due int")
    checked = servicing.checked_history(history, loans)
    assert sorted(str(r.reason) for r in checked.collect()) == ["None", "before the funding month", "conflicting reports", "conflicting reports", "unknown loan"]
    assert [(r.as_of_date, r.months_on_book) for r in servicing.clean_history(checked).collect()] == [(day, 0)]


def test_lift_counts_an_order_once(spark):
    lines = [("A-1", "x"), ("A-2", "y"), ("A-3", "y"), ("B-1", "x"), ("C", None), ("A", "y")]
    orders = spark.createDataFrame(lines, "order_id string, model string")
    assert [tuple(r) for r in sales.models_bought_together(orders).collect()] == [("x", "y", 1, 2, 2, 1.0)]


def test_unchanged_policy_has_no_impact(spark, sf0001):
    same = underwriting.policy_change_impact(spark, sf0001, new_base_rate=0.055).collect()
    assert all(r.old_decision == r.new_decision and r.old_approved_amount == r.new_approved_amount for r in same)
    higher = underwriting.policy_change_impact(spark, sf0001).collect()
    assert sum(r.requests for r in higher) == sum(r.requests for r in same)


def test_decisions_per_channel_add_up(spark, sf0001):
    facts = underwriting.decision_facts(spark, sf0001)
    rates = underwriting.approval_rate_by_channel_month(spark, sf0001).agg(F.sum("requests"), F.sum("declines")).first()
    assert tuple(rates) == (facts.count(), facts.where("decision = 'DECLINE'").count())
    for r in underwriting.late_arrival_report(spark, sf0001).collect():
        assert r.late_requests == r.approve + r.conditional_approve + r.decline + r.undecided > 0


def test_risk_deciles_rank_newer_loans(spark, sf001):
    rows = sorted(portfolio.default_model_validation(spark, sf001).collect())
    assert [r.decile for r in rows] == list(range(1, 11))
    assert max(r.loans for r in rows) - min(r.loans for r in rows) <= 1 and rows[0].loans >= rows[-1].loans
    shares = [r.predicted_defaults / r.loans for r in rows]
    assert shares == sorted(shares, reverse=True)
    assert sum(r.defaults for r in rows[:5]) > sum(r.defaults for r in rows[5:])
