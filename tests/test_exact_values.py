"""Sums that lose nothing, and shares that round right at ties, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fennec.functions.rounding import exact_mean, exact_sum
from fennec.operators.ordered import running_total
from fennec.plans import portfolio
from fennec.plans.curation import request_validation
from fennec.plans.underwriting import counter_offers
from fennec.sources.schemas import BIKE_ORDERS
from fennec.streaming.monthly_sales_stream import monthly_totals, start_monthly_sales_stream


@pytest.mark.parametrize(
    ("values", "total"),
    [([0.1] * 10, 1.0), ([1.0, 1e23, None], 1e23 + 1), ([0.0000001, 0.0000002], 0.0000003), ([1.0, math.nan], math.nan), ([None], None)],
)
def test_every_value_reaches_the_sum(spark, values, total):
    row = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).first()
    assert row.s == pytest.approx(total, nan_ok=True) if total is not None else row.s is None
    if total is not None:
        assert row.m == pytest.approx(total / sum(v is not None for v in values), nan_ok=True)


def test_running_total_takes_any_fraction(spark):
    values = [0.5, 0.125, None, 0.0001, 1e18, -1e18, 2.675]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v double")
    got = [r.t for r in running_total(rows, ["k"], "v", "t", num_partitions=3).orderBy("k").collect()]
    assert got[:4] == pytest.approx([0.5, 0.625, 0.625, 0.6251], abs=1e-12)
    assert got[4] == 1e18 and len(got) == 7
    days = [(i, v, dt.date(2024, 1, 1 + i)) for i, v in enumerate([0.001, 0.002, 0.002])]
    loans = spark.createDataFrame(days, "loan_id long, loan_amount double, funded_date date")
    assert [r[-1] for r in portfolio.running_funded_total(loans).orderBy("loan_id").collect()] == [0.0, 0.0, 0.01]


def test_validation_reports_inputs_below_zero(spark):
    columns = "request_id long, credit_score int, annual_income double, existing_monthly_debt double, loan_amount_requested double, vehicle_value double, vehicle_year int, term_months int"
    rows = [(1, 700, -1.0, -5.0, 100.0, -2.0, 2020, -3), (2, 700, 1.0, 0.0, 0.0, 1.0, 2020, None), (3, None, None, None, None, None, None, 0), (1, 700, -1.0, -5.0, 100.0, -2.0, 2020, -3)]
    found = {r.request_id: r.problems for r in request_validation(spark.createDataFrame(rows, columns)).collect()}
    every = ["credit_score", "annual_income", "existing_monthly_debt", "loan_amount_requested", "vehicle_value", "vehicle_year", "term_months"]
    assert found == {1: ["annual_income", "vehicle_value", "term_months"], 3: every}


def test_streamed_months_sum_before_they_round(spark, scratch):
    lines = [{"order_id": f"SO{i}-1", "order_date": dt.date(2024, 1, 5), "revenue": 0.004, "net_revenue": None, "order_qty": 1} for i in range(3)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BIKE_ORDERS)
    spark.createDataFrame([{f.name: None for f in BIKE_ORDERS} | x for x in lines], schema).write.parquet(f"{scratch}/in")
    start_monthly_sales_stream(spark, f"{scratch}/in", f"{scratch}/states", f"{scratch}/ck").awaitTermination()
    assert [tuple(r) for r in monthly_totals(spark, f"{scratch}/states").collect()] == [("2024-01", 3, 3, 0.01, None)]


def test_a_missing_cap_does_not_bind_a_counter_offer(spark):
    columns = "ltv_breach boolean, dti_breach boolean, income_breach boolean, rate double, term int, max_dti double, max_ltv double, gross_monthly_income double, existing_monthly_debt double, loan_amount_requested double, vehicle_value double, max_loan_by_income double"
    rows = [(True, False, False, 0.06, 60, 0.4, 1.0, 5000.0, 0.0, 20000.0, 18000.0, cap) for cap in (None, 17000.0)]
    assert sorted(r.counter_amount for r in counter_offers(spark.createDataFrame(rows, columns)).collect()) == [17000.0, 18000.0]


def test_shares_at_ties(spark):
    # 23 of 80 is 28.75%
    apps = spark.createDataFrame([("Prime", "Approved" if i < 23 else "Declined", 700, 5.0) for i in range(80)], "credit_tier string, decision string, credit_score int, interest_rate double")
    assert portfolio.approval_by_tier(apps).first().approval_rate_pct == 28.8
    assert portfolio.approval_overview(apps).first().approval_rate_pct == 28.8
    assert portfolio.approval_split(apps).first().approved_pct == 28.8
    assert [r.approval_pct for r in portfolio.tier_stats(apps).collect() if r.credit_tier == "Prime"] == [28.75]
