"""Each report with reference SQL returns the rows DuckDB computes from that SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from fennec.jobs import portfolio, sales, underwriting
from fennec.plans.sql import ORACLE_SQL

JOBS = {
    **{n: getattr(portfolio, n) for n in dir(portfolio) if n in ORACLE_SQL},
    **{n: getattr(sales, n) for n in dir(sales) if n in ORACLE_SQL},
    **{n: getattr(underwriting, n) for n in dir(underwriting) if n in ORACLE_SQL},
}
TABLES = ["credit_requests", "auto_applications", "loan_performance", "loan_status_history", "bike_orders"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(base):
        pytest.skip("table folder missing")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, duck, name):
    base, con = duck
    df = JOBS[name](spark, base)
    rel = con.sql(ORACLE_SQL[name])
    assert rel.columns == df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not _same(g, e)]
    assert not bad, bad[:3]
