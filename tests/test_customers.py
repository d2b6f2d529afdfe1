"""Customer reach and product bundles against exact counts, on orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from fennec.plans import customer_reach, sales


def test_reach_counts_a_customer_once_in_a_year(spark):
    draw, start = random.Random(2), dt.date(2022, 1, 15)
    rows = [(f"c{draw.randint(0, 3000)}", draw.choice(["A", "A", "a "]), start + dt.timedelta(days=draw.randint(0, 500))) for _ in range(6000)]
    rows += [("x", "B", dt.date(2022, 1, 31)), ("x", "B", dt.date(2023, 3, 1)), ("y", "B", None), rows[0]]
    summaries = customer_reach.daily_customers(spark.createDataFrame(rows, "customer_name string, country string, order_date date"))
    found = {(r.country, r.month): r.active_customers for r in customer_reach.customer_reach(summaries).collect()}
    months = {}
    for country in ("A", "a ", "B"):
        days = [d for _, c, d in rows if c == country and d]
        month = min(days).replace(day=1)
        while month <= max(days):
            after = (month + dt.timedelta(days=32)).replace(day=1)
            months[country, f"{month:%Y-%m}"] = len({n for n, c, d in rows if c == country and d and after - dt.timedelta(days=365) <= d < after})
            month = after
    assert set(found) == set(months)
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in months.items())
    assert found["B", "2022-12"] == 1 and found["B", "2023-02"] == 0


def test_bundles_are_all_common_sets(spark):
    draw = random.Random(4)
    orders = [sorted(draw.sample("abcdefg", draw.choice([1, 2, 3, 4, 5]))) for _ in range(300)]
    lines = [(f"SO{i}-{k}", m) for i, models in enumerate(orders) for k, m in enumerate(models)] + [("SO999-1", None)]
    baskets = sales.order_models(spark.createDataFrame(lines, "order_id string, model string"))
    found = {tuple(r.models): (r.orders, r.lift) for r in sales.product_bundles(baskets, least_share=0.05).collect()}
    held = {s: sum(set(s) <= set(o) for o in orders) for n in range(1, 8) for s in combinations("abcdefg", n)}
    wanted = {s: n for s, n in held.items() if len(s) > 2 and n >= 15}
    assert {s: n for s, (n, _) in found.items()} == wanted and wanted
    for s, (n, lift) in found.items():
        chance = 1.0
        for m in s:
            chance *= held[(m,)] / 300
        assert lift == pytest.approx(n / 300 / chance)
    assert sales.product_bundles(baskets.limit(0)).collect() == []
