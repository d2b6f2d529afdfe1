"""Streams stopped and restarted end with the batch result.

The input files are slices of the test tables written in arrival order;
extra files re-send copies of earlier rows to imitate redeliveries.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fennec.plans import sales
from fennec.sources.io import load
from fennec.streaming.monthly_sales_stream import monthly_totals, start_monthly_sales_stream
from fennec.streaming import request_bursts_stream as burst_stream

AS_OF = "2025-01-01"


def _slices(table: pa.Table, parts: int) -> list[pa.Table]:
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _write(folder: str, name: str, table: pa.Table) -> None:
    pq.write_table(table, os.path.join(folder, name))


def _rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_monthly_sales_stream_retracts_late_conflicts(spark, scratch, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "bike_orders.parquet"))
    parts = _slices(table, 3)
    src, states, ck = (os.path.join(scratch, d) for d in ("in", "states", "ck"))
    os.makedirs(src)
    _write(src, "part-0.parquet", parts[0])
    q = start_monthly_sales_stream(spark, src, states, ck)
    q.awaitTermination()
    first = monthly_totals(spark, states).count()
    _write(src, "part-1.parquet", parts[1])
    _write(src, "part-2.parquet", parts[2])
    # A corrected version of an order line counted in the first run: its
    # order_id must now drop out of the totals entirely.
    early = parts[0].slice(0, 1).to_pylist()[0]
    early["order_qty"] = (early["order_qty"] or 0) + 5
    _write(src, "part-3.parquet", pa.Table.from_pylist([early], schema=table.schema))
    q = start_monthly_sales_stream(spark, src, states, ck, max_files_per_trigger=1)
    q.awaitTermination()
    streamed = monthly_totals(spark, states)
    full = pa.concat_tables([table, pa.Table.from_pylist([early], schema=table.schema)])
    batch_src = os.path.join(scratch, "batch")
    os.makedirs(batch_src)
    _write(batch_src, "bike_orders.parquet", full)
    batch = sales.monthly_sales(sales.load_orders(load(spark, batch_src, "bike_orders")))
    assert first > 0
    assert _rows(streamed, "year_month") == _rows(batch, "year_month")


def _plain_bursts(requests: list[dict]) -> dict[tuple, tuple]:
    """Every hour of every channel, judged against the 168 hours before it."""
    hours = Counter((r["channel"], r["submitted_at"].replace(minute=0, second=0, microsecond=0)) for r in {r["request_id"]: r for r in requests}.values())
    out = {}
    for (channel, hour), n in hours.items():
        usual = sum(hours[channel, hour - dt.timedelta(hours=k)] for k in range(1, 169)) / 168
        first = min(h for c, h in hours if c == channel)
        if n >= 3 and n > 3 * usual and hour - first >= dt.timedelta(hours=168):
            out[channel, hour] = (n, usual)
    return out


def test_late_requests_correct_and_withdraw_bursts(spark, scratch, sf0001, monkeypatch):
    monkeypatch.setattr(burst_stream, "TOTALS_EVERY", 2)
    schema = pq.read_schema(os.path.join(sf0001, "credit_requests.parquet"))
    draw, start = random.Random(3), dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=draw.randint(0, 60 * 24 * 30)) for _ in range(300)]
    times += [start + dt.timedelta(days=20, minutes=k) for k in range(5)]
    rows = [dict.fromkeys(schema.names) | {"request_id": i, "channel": draw.choice(["web", "Web "]), "submitted_at": t} for i, t in enumerate(times)]
    # Many requests of the days before, which arrive last, turn the run of day 20 into an ordinary hour.
    late = [rows[0] | {"request_id": 1000 + i, "channel": c, "submitted_at": start + dt.timedelta(days=19, minutes=i)} for i in range(400) for c in ["web"]]
    files = [rows[:150], rows[150:], rows[:40], late[:200], late[200:] + rows[290:]]
    source, folder = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    for upto in (2, 5):
        for k in range(upto):
            if not os.path.exists(os.path.join(source, f"part-{k}.parquet")):
                _write(source, f"part-{k}.parquet", pa.Table.from_pylist(files[k], schema=schema))
        burst_stream.start_request_bursts_stream(spark, source, folder, max_files_per_trigger=1).awaitTermination()
        found = {(r.channel, r.hour): (r.requests, r.usual) for r in spark.read.parquet(f"{folder}/bursts").collect()}
        assert found == _plain_bursts([r for f in files[:upto] for r in f])
        assert found
