"""Loan endings, losses and yields against plain loops and worked values."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from fennec.jobs import portfolio
from fennec.plans import loan_outcomes, loan_timeline

CLEAN = "loan_id long, as_of_date date, status string, days_past_due int, funded_date date, months_on_book int"
LOANS = "loan_id long, application_id long, funded_date date, loan_amount double, interest_rate double, term_months int, monthly_payment double, remaining_balance double"


def history(spark, loans: dict[int, list[tuple]], funded: dt.date = dt.date(2024, 1, 31)):
    """Reports ``(months on book, status)`` at month ends of loans funded on one day."""
    rows = [(i, dt.date(2024 + m // 12, m % 12 + 1, 28), status, 0, funded, m) for i, reports in loans.items() for m, status in reports]
    return spark.createDataFrame(rows, CLEAN)


def test_young_loans_count_while_observed(spark):
    clean = history(spark, {1: [(0, "Current"), (1, "Default"), (2, "Current")], 2: [(0, "Current")], 3: [(3, "Paid Off")], 4: [(4, None)]})
    got = [tuple(r) for r in loan_outcomes.loan_survival(clean).orderBy("months_on_book").collect()]
    third = 100 / 3
    wanted = [(0, 4, 0, 0, 100, 0, 0), (1, 3, 1, 0, 2 * third, third, 0), (2, 2, 0, 0, 2 * third, third, 0), (3, 2, 0, 1, third, third, third), (4, 1, 0, 0, third, third, third)]
    assert [pytest.approx(w) for w in wanted] == got
    assert loan_outcomes.loan_survival(clean.limit(0)).collect() == []


def test_final_stages_lose_all_or_nothing(spark, sf001):
    rows = {r.stage: r for r in portfolio.lifetime_loss_forecast(spark, sf001).collect()}
    for stage in ("Default", "Charged Off"):
        assert rows[stage].expected_loss == pytest.approx(rows[stage].balance)
    assert rows["Paid Off"].expected_loss == 0
    assert 0 < rows["Current"].expected_loss < rows["Current"].balance


def test_loss_falls_with_the_balance():
    # Half of the current loans default each month: of 2 months, 1/2 lose all and 1/4 lose half.
    shares = loan_outcomes.loss_shares({("Current", "Current"): 1, ("Current", "Default"): 1}, ["Current", "Default", "Stuck"], 2)
    assert shares == pytest.approx(np.array([[0.5, 1, 0], [0.625, 1, 0]]))


def plain_yield(loans: list[tuple], ends: dict[int, tuple]) -> float | None:
    """The yearly yield by paying off each loan month by month and trying rates."""
    flows = defaultdict(float)
    for i, _, _, amount, rate, term, *_ in loans:
        rate, (kind, months) = rate / 1200, ends[i]
        level = amount / term if rate == 0 else amount * rate / (1 - (1 + rate) ** -term)
        owed, flows[0] = amount, flows[0] - amount
        for m in range(months + 1):
            if m == months and kind == "Default":
                break
            if m == months and kind == "Paid Off":
                flows[m] += owed * (1 + rate if m else 1)
            elif 1 <= m <= term:
                flows[m] += level
                owed -= level - owed * rate
            if m == months and kind is None:
                flows[m] += owed
    low, high = -0.999999, 10.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(f / (1 + middle) ** m for m, f in flows.items()) > 0 else (low, middle)
    return 100 * ((1 + low) ** 12 - 1)


@pytest.mark.parametrize(
    "ends",
    [
        {1: (None, 5), 2: (None, 9), 3: (None, 30)},
        {1: ("Paid Off", 5), 2: ("Default", 4), 3: ("Paid Off", 0)},
        {1: ("Default", 1), 2: ("Default", 2), 3: (None, 0)},
        {1: ("Paid Off", 1), 2: ("Paid Off", 40), 3: ("Default", 24)},
    ],
)
def test_yield_of_a_cohort(spark, ends):
    day = dt.date(2024, 1, 31)
    loans = [(1, 1, day, 9000.0, 12.0, 36, 0.0, 0.0), (2, 2, day, 5000.0, 0.0, 24, 0.0, 0.0), (3, 3, day, 7000.0, 7.5, 24, 0.0, 0.0)]
    clean = history(spark, {i: [(m, kind or "Current")] for i, (kind, m) in ends.items()})
    (row,) = loan_outcomes.loan_yield(spark.createDataFrame(loans, LOANS), clean).collect()
    assert (row.cohort, row.loans, row.lent) == ("2024-01", 3, 21000.0)
    assert row.annual_yield_pct == pytest.approx(plain_yield(loans, ends), rel=1e-6, abs=1e-6)


def test_yield_equals_the_rate_without_defaults_and_is_unknown_without_payments(spark):
    day = dt.date(2024, 1, 31)
    loans = spark.createDataFrame([(1, 1, day, 9000.0, 12.0, 36, 0.0, 0.0), (2, 2, day, 100.0, 12.0, 60, 0.0, 0.0)], LOANS)
    paid = loan_outcomes.loan_yield(loans, history(spark, {1: [(7, "Paid Off")], 2: [(3, "Late")]})).first()
    assert paid.annual_yield_pct == pytest.approx(100 * (1.01**12 - 1))
    assert loan_outcomes.loan_yield(loans, history(spark, {1: [(1, "Default")], 2: [(0, "Default")]})).first().annual_yield_pct is None
    assert loan_outcomes.loan_yield(loans, history(spark, {1: [(0, "Paid Off")], 2: [(0, "Paid Off")]})).first().annual_yield_pct is None


def test_status_on_due_dates(spark):
    loans = spark.createDataFrame([(1, 1, dt.date(2024, 1, 31), 9000.0, 12.0, 3, 10.0, 0.0), (2, 2, dt.date(2024, 1, 5), 1.0, 1.0, 60, 5.0, 0.0)], LOANS)
    reports = [(1, dt.date(2024, 2, 29), "Late", 3), (1, dt.date(2024, 3, 30), None, None), (9, dt.date(2024, 3, 31), "Current", 0)]
    clean = spark.createDataFrame([(*r, dt.date(2024, 1, 31), 1) for r in reports], CLEAN)
    got = sorted(tuple(r) for r in loan_timeline.status_when_due(loans, clean).collect())
    assert got == [
        (1, 1, dt.date(2024, 2, 29), 10.0, dt.date(2024, 2, 29), "Late", 3),
        (1, 2, dt.date(2024, 3, 31), 10.0, dt.date(2024, 3, 30), None, None),
        (2, 1, dt.date(2024, 2, 5), 5.0, None, None, None),
        (2, 2, dt.date(2024, 3, 5), 5.0, None, None, None),
    ]


def test_spells_cover_every_report(spark, sf001):
    spells = portfolio.delinquency_spells(spark, sf001).collect()
    assert sum(r.reports for r in spells) == portfolio.servicing_history_load(spark, sf001).count()
    assert all(r.stage != r.next_stage and r.start_date <= r.end_date for r in spells)
