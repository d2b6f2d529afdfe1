"""Distributed operators against plain windows, NumPy and pandas."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fennec.operators.boxstats import approx_quartiles, box_stats
from fennec.operators.histogram import histogram
from fennec.operators.ordered import attach_group_mean, rank_within, running_total


@pytest.fixture(scope="module")
def ordered_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        day = None if i % 97 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        key = f"SO{rng.randint(1, 400)}-{rng.randint(1, 3)}"
        rows.append((i, day, key, round(rng.uniform(0, 500), 2), rng.choice(["a", "b", "b", "b", None])))
    return spark.createDataFrame(rows, "id long, d date, k string, v double, g string")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_running_total_equals_range_window(spark, ordered_rows, parts):
    got = running_total(ordered_rows, ["d", "k"], "v", "run", 2, parts)
    w = Window.orderBy(F.col("d").asc_nulls_first(), F.col("k").asc_nulls_first())
    cents = F.rint(F.col("v") * 100).cast("long")
    exp = ordered_rows.withColumn("run", F.sum(cents).over(w) / 100.0)
    a = {r.id: r.run for r in got.collect()}
    b = {r.id: r.run for r in exp.collect()}
    assert a == b
    total = ordered_rows.agg(F.sum(F.rint(F.col("v") * 100))).collect()[0][0] / 100.0
    assert max(a.values()) == total


@pytest.mark.parametrize("band", [0.5, 40.0, 1000.0])
def test_rank_within_equals_rank_window(spark, ordered_rows, band):
    common = F.when(F.col("id") % 3 == 0, 250.0).when(F.col("id") % 50 == 1, None).when(F.col("id") % 70 == 2, float("nan"))
    rows = ordered_rows.withColumn("v", F.when((F.col("id") % 3 == 0) | (F.col("id") % 50 == 1) | (F.col("id") % 70 == 2), common).otherwise(F.col("v")))
    got = rank_within(rows, "g", "v", "rk", band)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    exp = rows.withColumn("rk", F.rank().over(w))
    a = {r.id: r.rk for r in got.collect()}
    b = {r.id: r.rk for r in exp.collect()}
    assert a == b


def test_group_mean_with_null_group(spark, ordered_rows):
    got = attach_group_mean(ordered_rows, "g", "v", "m").collect()
    pdf = ordered_rows.toPandas()
    means = pdf.groupby(pdf.g.fillna("<null>")).v.mean()
    for r in got:
        assert abs(r.m - means["<null>" if r.g is None else r.g]) < 1e-9
    assert len(got) == ordered_rows.count()


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(40, 12, 3000), 1)
    rows = [("x", float(v)) for v in a] + [("flat", 7.0)] * 5 + [("x", None)]
    df = spark.createDataFrame(rows, "s string, v double")
    got = histogram(df, F.col("s"), F.col("v"), 25).orderBy("series", "bin").collect()
    counts, edges = np.histogram(a, bins=25)
    xs = [r for r in got if r.series == "x"]
    assert [r["count"] for r in xs] == counts.tolist()
    assert [r.lo for r in xs] == edges[:-1].tolist()
    assert [r.hi for r in xs] == edges[1:].tolist()
    flat = [r for r in got if r.series == "flat"]
    fc, fe = np.histogram(np.array([7.0] * 5), bins=25)
    assert [r["count"] for r in flat] == fc.tolist()
    assert flat[0].lo == fe[0] and flat[-1].hi == fe[-1]


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(9)
    groups = {"a": np.round(rng.normal(10, 2, 500), 2), "b": np.round(rng.exponential(3, 300), 2)}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    got = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    for g, vs in groups.items():
        q1, med, q3 = np.percentile(vs, [25, 50, 75])
        iqr = q3 - q1
        inside = vs[(vs >= q1 - 1.5 * iqr) & (vs <= q3 + 1.5 * iqr)]
        r = got[g]
        # Both engines interpolate linearly at p * (n - 1); they may write
        # the interpolation differently, so quartiles agree to the last bits.
        assert r.n == len(vs)
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), rel=1e-12)
        assert (r.whisker_lo, r.whisker_hi) == (inside.min(), inside.max())
        assert r.outlier_count == len(vs) - len(inside)


def test_approx_quartiles_within_rank_bound(spark):
    rng = np.random.default_rng(1)
    vs = np.round(rng.uniform(3, 25, 20000), 2)
    df = spark.createDataFrame([("t", float(v)) for v in vs], "g string, v double")
    r = approx_quartiles(df, "g", F.col("v")).collect()[0]
    s = np.sort(vs)
    n = len(s)
    for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        ranks = np.nonzero(s == q)[0] + 1
        assert ranks.size and min(abs(ranks - p * n)) <= 0.01 * n + 1
    assert r.q1 <= r.median <= r.q3 and r.n == n


def test_repartitioning_changes_no_report(spark, sf001):
    from fennec.jobs import sales

    a = {r.order_id: tuple(r) for r in sales.running_revenue(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.order_id: tuple(r) for r in sales.running_revenue(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    last = pd.Series([r[3] for r in a.values()]).max()
    total = sales.order_count(spark, sf001).collect()[0][0]
    assert len(a) == total and last > 0
