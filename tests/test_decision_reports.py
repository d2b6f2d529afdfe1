"""Decision analytics against pandas and NumPy over the decision facts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fennec.jobs import underwriting as jobs

TIERS = ["Super Prime", "Prime", "Near Prime", "Subprime", "Deep Subprime"]


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return jobs.decision_facts(spark, sf001).toPandas()


def test_facts_one_row_per_request(facts, spark, sf001):
    from fennec.sources.io import load

    n = load(spark, sf001, "credit_requests").select("request_id").distinct().count()
    assert len(facts) == n == facts.request_id.nunique()
    assert set(facts.tier) <= set(TIERS) | {"N/A"}


def test_decision_mix(spark, sf001, facts):
    got = {r.decision: (r["count"], r.pct) for r in jobs.decision_mix(spark, sf001).collect()}
    decided = facts.dropna(subset=["decision"])
    counts = decided.decision.value_counts()
    for d, c in counts.items():
        assert got[d] == (c, round(100 * c / len(decided), 1))
    assert sum(c for c, _ in got.values()) == len(decided)


def test_tier_decision_matrix(spark, sf001, facts):
    got = {r.credit_tier: r for r in jobs.tier_decision_matrix(spark, sf001).collect()}
    assert list(got) == TIERS
    for t in TIERS:
        sub = facts[facts.tier == t]
        assert got[t].approve == (sub.decision == "APPROVE").sum()
        assert got[t].conditional_approve == (sub.decision == "CONDITIONAL APPROVE").sum()
        assert got[t].decline == (sub.decision == "DECLINE").sum()


@pytest.mark.parametrize("column,job", [("dti", jobs.dti_histogram), ("ltv", jobs.ltv_histogram)])
def test_histograms(spark, sf001, facts, column, job):
    rows = job(spark, sf001).collect()
    series = {
        "approved": facts[facts.decision.isin(["APPROVE", "CONDITIONAL APPROVE"])],
        "declined": facts[facts.decision == "DECLINE"],
    }
    for name, sub in series.items():
        x = (sub[column].dropna() * 100).to_numpy()
        counts, edges = np.histogram(x, bins=25)
        got = sorted((r for r in rows if r.series == name), key=lambda r: r.bin)
        assert [r["count"] for r in got] == counts.tolist()
        assert np.allclose([r.lo for r in got], edges[:-1], rtol=0, atol=1e-9)
        assert sum(r["count"] for r in got) == len(x)


def test_rate_vs_score(spark, sf001, facts):
    got = {r.request_id: r.rate_pct for r in jobs.rate_vs_score(spark, sf001).collect()}
    priced = facts.dropna(subset=["rate"])
    assert set(got) == set(priced.request_id)
    assert all(got[k] == v * 100 for k, v in zip(priced.request_id, priced.rate))


def test_tier_summary(spark, sf001, facts):
    got = {r.credit_tier: r for r in jobs.tier_summary(spark, sf001).collect()}
    assert list(got) == TIERS
    for t in TIERS:
        sub = facts[facts.tier == t]
        apps = sub.credit_score.notna().sum()
        approvals = sub.decision.isin(["APPROVE", "CONDITIONAL APPROVE"]).sum()
        r = got[t]
        assert (r.applications, r.approvals) == (apps, approvals)
        assert r.approval_rate == np.round(approvals / apps * 100, 1)
        for col, field in [("rate", "avg_rate"), ("dti", "avg_dti"), ("ltv", "avg_ltv")]:
            m = sub[col].dropna()
            exp = np.round(m.mean() * 100, 2) if len(m) else None
            assert r[field] == pytest.approx(exp, abs=1e-9)


def test_decision_counts_add_up(facts, sf001):
    raw = pd.read_parquet(f"{sf001}/credit_requests.parquet").drop_duplicates("request_id")
    needed = raw[["existing_monthly_debt", "loan_amount_requested", "vehicle_year"]].isna().any(axis=1)
    unusable = needed | (raw[["annual_income", "vehicle_value"]].fillna(0) == 0).any(axis=1) | (raw.term_months == 0)
    undecided = raw.credit_score.isna() | unusable & raw.credit_score.between(500, 850)
    assert pd.Series(facts.decision).isna().sum() == undecided.sum()
