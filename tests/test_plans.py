"""Physical plans: native expressions, pruned scans, no single-task windows."""

from __future__ import annotations

from fennec.jobs import portfolio, sales
from fennec.plans import underwriting
from fennec.sources.io import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_underwriting_is_one_narrow_stage_without_python(spark, sf001):
    df = underwriting.underwrite(load(spark, sf001, "credit_requests"), as_of="2025-01-01")
    df.collect()  # adaptive execution shows codegen stages once they have run
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1  # only the dedup of redelivered copies
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = portfolio.approval_overview(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<decision:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(portfolio.high_risk_applications(spark, sf001))
    assert "PushedFilters: [IsNotNull(ltv_ratio), IsNotNull(dti_ratio), GreaterThan(ltv_ratio,1.1)" in plan


def test_running_totals_do_not_window_raw_rows_in_one_task(spark, sf001):
    for df in (sales.running_revenue(spark, sf001), portfolio.running_funded_total(spark, sf001)):
        df.collect()
        plan = _plan(df)
        assert "rangepartitioning" in plan
        assert "ReusedExchange" in plan
        # the only single-partition window runs over one row per partition
        for line in plan.splitlines():
            if "Window [" in line and "], [], [" in line:
                assert "_total" in line


def test_top_customers_uses_top_k(spark, sf001):
    df = sales.top_customers(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(df)


def test_growing_tables_are_joined_without_a_broadcast_hint(spark, sf001):
    from fennec.plans.portfolio import funded

    joined = funded(load(spark, sf001, "auto_applications"), load(spark, sf001, "loan_performance"))
    logical = joined._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in logical and "broadcast" not in logical.lower()
    for df in (portfolio.default_by_tier(spark, sf001), portfolio.delinquent_loans(spark, sf001)):
        assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()
