"""Loads, key checks, profiles and sinks."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq

from fennec.jobs import portfolio as pjobs
from fennec.jobs import sales as sjobs
from fennec.plans.curation import sales_load
from fennec.sources.io import create_table, key_violations, load, load_table, table_profile, write_report
from fennec.sources.schemas import BIKE_ORDERS


def test_sales_load_rerun_adds_nothing(spark, scratch, odd_dir):
    lines = load(spark, odd_dir, "bike_orders")
    first = sales_load(spark, lines, f"{scratch}/first", scratch)
    n = first.count()
    again = sales_load(spark, lines, f"{scratch}/again", scratch)
    assert first.count() == again.count() == n == again.select("order_id").distinct().count()
    raw = pq.read_table(os.path.join(odd_dir, "bike_orders.parquet")).to_pandas()
    versions = raw.drop_duplicates().groupby("order_id").size()
    assert n == (versions == 1).sum()
    quarantine = spark.read.parquet(os.path.join(scratch, "again", "quarantine"))
    conflicted = set(versions[versions > 1].index)
    assert {r.order_id for r in quarantine.select("order_id").distinct().collect()} == conflicted
    table = next(t.name for t in spark.catalog.listTables() if t.name.endswith(hashlib.sha1(scratch.encode()).hexdigest()[:10]))
    assert spark.table(table).count() == n
    assert spark.table(table).inputFiles()[0].startswith(f"file://{scratch}/again")


def test_duplicate_keys_tell_copies_from_conflicts(spark, odd_dir):
    got = {r.order_id: (r.copies, r.versions) for r in sjobs.duplicate_order_keys(spark, odd_dir).collect()}
    raw = pq.read_table(os.path.join(odd_dir, "bike_orders.parquet")).to_pandas()
    copies = raw.groupby("order_id").size()
    versions = raw.drop_duplicates().groupby("order_id").size()
    exp = {k: (int(copies[k]), int(versions[k])) for k in copies.index if copies[k] > 1}
    assert got == exp


def test_portfolio_load_quarantines_orphans(spark, odd_dir):
    funded = pjobs.portfolio_load(spark, odd_dir)
    apps = pq.read_table(os.path.join(odd_dir, "auto_applications.parquet")).to_pandas()
    loans = pq.read_table(os.path.join(odd_dir, "loan_performance.parquet")).to_pandas()
    matched = loans[loans.application_id.isin(apps.application_id)]
    assert funded.count() == len(matched)
    assert set(funded.columns) >= {"loan_id", "credit_tier", "decision", "ltv_ratio"}


def test_key_violations_and_profile(spark, sf0001):
    lines = load(spark, sf0001, "bike_orders")
    dup = key_violations(lines, "order_id").collect()
    raw = pq.read_table(os.path.join(sf0001, "bike_orders.parquet")).to_pandas()
    assert len(dup) == (raw.order_id.value_counts() > 1).sum()
    prof = {r.table_name: r.row_count for r in pjobs.table_profile(spark, sf0001).collect()}
    for name, n in prof.items():
        assert n == pq.ParquetFile(os.path.join(sf0001, f"{name}.parquet")).metadata.num_rows
    assert table_profile({"x": lines}).collect()[0].row_count == len(raw)


def test_write_then_read_round_trips(spark, scratch, sf0001):
    orders = sjobs.monthly_sales(spark, sf0001)
    for fmt in ("parquet", "csv"):
        path = os.path.join(scratch, f"monthly_{fmt}")
        write_report(orders, path, fmt=fmt)
        back = (
            spark.read.schema(orders.schema).option("header", "true").csv(path)
            if fmt == "csv"
            else spark.read.parquet(path)
        )
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, orders.collect()), key=str)
    memo_path = os.path.join(scratch, "memo_text")
    write_report(orders.selectExpr("cast(year_month as string) as value"), memo_path, fmt="text")
    assert spark.read.text(memo_path).count() == orders.count()


def test_create_table_is_idempotent_and_csv_loads(spark, scratch, sf0001):
    location = os.path.join(scratch, "typed_orders")
    create_table(spark, "typed_orders", location, BIKE_ORDERS)
    create_table(spark, "typed_orders", location, BIKE_ORDERS)
    assert [f.name for f in spark.table("typed_orders").schema.fields] == [f.name for f in BIKE_ORDERS.fields]
    csv_path = os.path.join(scratch, "orders_csv")
    write_report(load(spark, sf0001, "bike_orders"), csv_path, fmt="csv")
    back = load_table(spark, csv_path, "bike_orders", fmt="csv")
    assert back.count() == load(spark, sf0001, "bike_orders").count()
