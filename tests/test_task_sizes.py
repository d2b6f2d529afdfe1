"""A task's share of a table depends on the number of rows, not on how well its files compress."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fennec.jobs import portfolio, sales
from fennec.operators import dealing
from fennec.plans import curation, servicing
from fennec.plans import sales as sales_plans
from fennec.streaming import request_bursts_stream as bursts

HISTORY_REPORTS = [
    "lifetime_loss_forecast",
    "status_when_due",
    "servicing_history_load",
    "vintage_default_curve",
    "loan_yield",
    "delinquency_roll_rates",
    "delinquency_spells",
    "loan_survival",
]


def test_reports_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    day = dt.date(2024, 1, 31)
    history = spark.createDataFrame([(k % 400, day, "Current", k // 400) for k in range(2000)], "loan_id long, as_of_date date, status string, days_past_due int")
    loans = spark.createDataFrame([(k, day) for k in range(400)], "loan_id long, funded_date date")
    checked = servicing.checked_history(history.unionAll(history), loans)
    tasks = checked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in tasks) == 2000 and len(tasks) > 30 and max(r.n for r in tasks) < 200
    assert {r.reason for r in checked.collect()} == {"conflicting reports"}


@pytest.mark.parametrize("name", HISTORY_REPORTS)
def test_history_reports_count_before_they_shuffle(spark, sf0001, monkeypatch, name):
    asked = []
    monkeypatch.setattr(servicing, "tasks_for", lambda rows: asked.append(rows.count()) or 13)
    getattr(portfolio, name)(spark, sf0001).collect()
    assert asked == [portfolio._reports(spark, sf0001).count()]


def test_the_forecast_deals_the_stored_history_by_loan(spark, sf0001, monkeypatch):
    """Files that hold very many reports don't each go to one task, which would sort them all."""
    asked = []
    monkeypatch.setattr(portfolio, "tasks_for", lambda rows: asked.append(rows.count()) or 13)
    portfolio.lifetime_loss_forecast(spark, sf0001).collect()
    assert asked == [portfolio._history(spark, sf0001).count()]


@pytest.mark.parametrize("name", ["sales_load", "sales_report_batch", "duplicate_order_keys", "order_line_checks"])
def test_order_lines_are_counted_and_shuffled_once(spark, sf0001, monkeypatch, name):
    asked = []
    monkeypatch.setattr(sales_plans, "tasks_for", lambda rows: asked.append(rows.count()) or 13)
    getattr(sales, name)(spark, sf0001).collect()
    assert asked == [sales._lines(spark, sf0001).count()]


def test_a_load_may_hold_conflicting_lines_only(spark, scratch):
    line = {"order_id": "SO1-1", "revenue": 1.0}
    lines = spark.createDataFrame([line, line | {"revenue": 2.0}, line], sales_plans.BIKE_ORDERS)
    assert curation.sales_load(spark, lines, f"{scratch}/load", scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/load/quarantine").count() == 3


@pytest.mark.parametrize("most", [curation.MOST_HELD, 0])
def test_a_load_shuffles_only_lines_that_share_an_id(spark, scratch, monkeypatch, most):
    """Unless very many ids repeat; what is loaded is the same."""
    compared = []
    monkeypatch.setattr(curation, "MOST_HELD", most)
    monkeypatch.setattr(curation, "sorted_out", lambda lines, *tasks: compared.append(lines.count()) or sales_plans.sorted_out(lines, *tasks))
    ids = [*(f"SO{k}-1" for k in range(50)), "twice", "twice", "changed", "changed", None]
    lines = spark.createDataFrame([{"order_id": name, "revenue": float(k if name == "changed" else 1)} for k, name in enumerate(ids)], sales_plans.BIKE_ORDERS)
    loaded = curation.sales_load(spark, lines, f"{scratch}/load{most}", scratch)
    assert sorted(str(r.order_id) for r in loaded.collect()) == sorted({str(x) for x in ids} - {"changed"})
    assert spark.read.parquet(f"{scratch}/load{most}/quarantine").count() == 2
    assert compared == [4 if most else len(ids)]


def test_hourly_counts_are_summed_in_tasks_of_their_own(spark, scratch):
    requests = spark.createDataFrame([("web", dt.datetime(2024, 1, 1, k % 24)) for k in range(48)], "channel string, submitted_at timestamp")
    held = []
    monitor = type(requests).coalesce
    type(requests).coalesce = lambda frame, n: held.append(n) or monitor(frame, n)
    try:
        bursts._write_batch(scratch)(requests, 99)
    finally:
        type(requests).coalesce = monitor
    assert not held and {r.requests for r in bursts.hourly_counts(spark, f"{scratch}/counts").collect()} == {2}
