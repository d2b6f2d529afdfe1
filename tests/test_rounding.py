from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fennec.functions.rounding import (
    exact_mean,
    exact_sum,
    round_exact_even,
    round_half_up,
    round_scaled_even,
)
from fennec.functions.text import grouped, money, percent


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    vals = [2.675, 0.125, 0.0005, 0.9335, 1.005, 2.5, 0.5, 1.5, -2.675, -0.125, -0.5, 0.0, 1e-7]
    for _ in range(20000):
        k = rng.randint(-2_000_000, 2_000_000)
        vals += [k / 1000.0, k / 10000.0, rng.uniform(-1e5, 1e5)]
    return spark.createDataFrame([(float(v),) for v in vals], "x double")


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4])
def test_exact_even_matches_python_round(values, n):
    rows = values.select("x", round_exact_even("x", n).alias("r")).collect()
    bad = [(r.x, r.r) for r in rows if r.r != round(r.x, n)]
    assert not bad, bad[:5]


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_scaled_even_matches_numpy_round(values, n):
    rows = values.select("x", round_scaled_even("x", n).alias("r")).collect()
    bad = [(r.x, r.r) for r in rows if r.r != float(np.round(r.x, n))]
    assert not bad, bad[:5]


def test_the_three_rules_disagree_where_documented(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,)], "x double")
    got = df.select(
        round_half_up("x", 2).alias("up"),
        round_exact_even("x", 2).alias("exact"),
        round_scaled_even("x", 2).alias("scaled"),
    ).collect()
    assert [tuple(r) for r in got] == [(2.68, 2.67, 2.68), (0.13, 0.12, 0.12), (-0.13, -0.12, -0.12)]


def test_text_formats_match_python(spark):
    vals = [0.9335, 1.2375, 15.0, 1234567.5, 29693.72, 0.0005, 1.15, 0.43, 2.5, 3.5, -1234.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(
        "x",
        percent("x", 1).alias("p1"),
        percent("x", 0).alias("p0"),
        money("x").alias("m"),
        grouped("x", 2).alias("g2"),
    ).collect()
    for r in rows:
        assert r.p1 == f"{r.x:.1%}"
        assert r.p0 == f"{r.x:.0%}"
        assert r.m == f"${r.x:,.0f}"
        assert r.g2 == f"{r.x:,.2f}"


def test_exact_sum_ignores_partitioning(spark):
    rng = random.Random(11)
    rows = [(i % 7, round(rng.uniform(0, 1000), 2)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    b = {
        r.g: (r.s, r.m)
        for r in df.repartition(13)
        .groupBy("g")
        .agg(exact_sum("v").alias("s"), exact_mean("v").alias("m"))
        .collect()
    }
    assert a == b
    empty = df.where(F.lit(False)).agg(exact_sum("v").alias("s")).collect()[0].s
    assert empty is None
