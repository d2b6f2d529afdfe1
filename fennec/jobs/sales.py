"""Sales jobs over ``bike_orders``, each taking ``(spark, base_dir)``.

Every report reads the loaded orders: exact copies once, conflicting
order_ids left out (``plans.sales.load_orders``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators.dealing import tasks_for
from fennec.plans import customer_reach as reach
from fennec.plans import sales as S
from fennec.plans.curation import sales_load as _sales_load
from fennec.session import run_dir
from fennec.sources.io import load, write_report


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "bike_orders")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.load_orders(_lines(spark, base_dir))


def sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create and fill the typed orders table; quarantine conflicting lines."""
    return _sales_load(spark, _lines(spark, base_dir), run_dir(spark, "sales_load", base_dir), base_dir)


def duplicate_order_keys(spark, base_dir):
    return S.duplicate_order_keys(_lines(spark, base_dir))


def order_count(spark, base_dir):
    return S.order_count(_orders(spark, base_dir))


def order_date_range(spark, base_dir):
    return S.order_date_range(_orders(spark, base_dir))


def distinct_countries(spark, base_dir):
    return S.distinct_countries(_orders(spark, base_dir))


def revenue_by_country(spark, base_dir):
    return S.revenue_by_country(_orders(spark, base_dir))


def revenue_by_model(spark, base_dir):
    return S.revenue_by_model(_orders(spark, base_dir))


def shipping_overview(spark, base_dir):
    return S.shipping_overview(_orders(spark, base_dir))


def shipping_by_country(spark, base_dir):
    return S.shipping_by_country(_orders(spark, base_dir))


def fast_orders(spark, base_dir):
    return S.fast_orders(_orders(spark, base_dir))


def margin_overview(spark, base_dir):
    return S.margin_overview(_orders(spark, base_dir))


def margin_by_model(spark, base_dir):
    return S.margin_by_model(_orders(spark, base_dir))


def top_customers(spark, base_dir):
    return S.top_customers(_orders(spark, base_dir))


def monthly_sales(spark, base_dir):
    return S.monthly_sales(_orders(spark, base_dir))


def running_revenue(spark, base_dir):
    return S.running_revenue(_orders(spark, base_dir))


def country_rank(spark, base_dir):
    return S.country_rank(_orders(spark, base_dir))


def order_vs_country_average(spark, base_dir):
    return S.order_vs_country_average(_orders(spark, base_dir))


def above_average_countries(spark, base_dir):
    return S.above_average_countries(_orders(spark, base_dir))


def order_line_checks(spark, base_dir):
    return S.order_line_checks(_orders(spark, base_dir))


# The sixteen result sets of the sales report script, in script order.
SALES_REPORTS = {
    "order_count": S.order_count,
    "order_date_range": S.order_date_range,
    "distinct_countries": S.distinct_countries,
    "revenue_by_country": S.revenue_by_country,
    "revenue_by_model": S.revenue_by_model,
    "shipping_overview": S.shipping_overview,
    "shipping_by_country": S.shipping_by_country,
    "fast_orders": S.fast_orders,
    "margin_overview": S.margin_overview,
    "margin_by_model": S.margin_by_model,
    "top_customers": S.top_customers,
    "monthly_sales": S.monthly_sales,
    "running_revenue": S.running_revenue,
    "country_rank": S.country_rank,
    "order_vs_country_average": S.order_vs_country_average,
    "above_average_countries": S.above_average_countries,
}


# Those with a row per order line, in order.
LISTINGS = {"fast_orders", "running_revenue", "order_vs_country_average"}


def sales_report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the orders once, then write each of the sixteen result sets.

    Returns ``result_set, rows`` per written set.
    """
    root = run_dir(spark, "sales_reports", base_dir)
    orders = _sales_load(spark, _lines(spark, base_dir), f"{root}/_load", base_dir=base_dir)
    shared = {"num_partitions": tasks_for(orders)}
    parts = []
    for name, build in SALES_REPORTS.items():
        path = f"{root}/{name}"
        write_report(build(orders, **(shared if name in LISTINGS else {})), path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("result_set"), "rows"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def customer_repeat_rate(spark, base_dir):
    return S.customer_repeat_rate(_orders(spark, base_dir))


def models_bought_together(spark, base_dir):
    return S.models_bought_together(_orders(spark, base_dir))


def ship_time_percentiles(spark, base_dir):
    return S.ship_time_percentiles(_orders(spark, base_dir))


def product_bundles(spark, base_dir):
    """Sets of models bought together; the models of each order are written once."""
    root = run_dir(spark, "product_bundles", base_dir)
    write_report(S.order_models(_orders(spark, base_dir)), f"{root}/baskets")
    return S.product_bundles(spark.read.parquet(f"{root}/baskets"))


def customer_reach(spark, base_dir):
    """Customers of the past year per country and month; the daily summaries are stored for further questions."""
    root = run_dir(spark, "customer_reach", base_dir)
    write_report(reach.daily_customers(_orders(spark, base_dir)), f"{root}/daily_customers")
    return reach.customer_reach(spark.read.parquet(f"{root}/daily_customers"))
