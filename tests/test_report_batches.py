"""Report batches write the same result sets as the single reports."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fennec.jobs import portfolio, sales
from fennec.session import output_dir


def _rows(df):
    return sorted(
        (tuple(r) for r in df.collect()),
        key=lambda row: tuple((v is None, str(v)) for v in row),
    )


@pytest.mark.parametrize(
    "batch, single, folder",
    [
        (portfolio.portfolio_report_batch, portfolio, "portfolio_reports"),
        (sales.sales_report_batch, sales, "sales_reports"),
    ],
)
def test_batch_result_sets_equal_single_reports(spark, sf0001, batch, single, folder):
    counts = {r["result_set"]: r["rows"] for r in batch(spark, sf0001).collect()}
    assert counts
    root = max(Path(output_dir(spark, folder, sf0001).removeprefix("file:")).iterdir(), key=lambda p: p.stat().st_mtime)
    for name, rows in counts.items():
        written = spark.read.parquet(f"{root}/{name}")
        alone = getattr(single, name)(spark, sf0001)
        assert written.columns == alone.columns, name
        assert rows == written.count()
        assert _rows(written) == _rows(alone), name


def test_score_histogram_counts_every_scored_decision_once(spark, sf001):
    hist = portfolio.score_histogram(spark, sf001)
    apps = pq.read_table(f"{sf001}/auto_applications.parquet").to_pandas()
    scored = apps[apps["credit_score"].notna()]
    got = {r["series"]: r["n"] for r in hist.groupBy("series").agg(F.sum("count").alias("n")).collect()}
    assert got == {
        "approved": int((scored["decision"] == "Approved").sum()),
        "declined": int((scored["decision"] == "Declined").sum()),
    }
    assert hist.groupBy("series").count().collect()[0]["count"] == 20
