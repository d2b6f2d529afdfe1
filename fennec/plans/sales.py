"""Sales reports over loaded bicycle order lines.

``load_orders`` turns raw order lines into the loaded orders table every
report reads: exact redeliveries count once and every line of an
``order_id`` seen in two or more different versions is quarantined.  The
lines are hash-partitioned on ``order_id`` once, and versions are compared
inside those partitions, so the load is a single shuffle.  Money is summed as exact decimals and rounded half away
from zero (``round_half_up``), as in the report script.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.functions.rounding import exact_mean, exact_sum, round_half_up
from fennec.operators.dealing import tasks_for
from fennec.operators.ordered import attach_group_mean, in_order, running_total
from fennec.sources.schemas import BIKE_ORDERS

ORDER_COLUMNS = [f.name for f in BIKE_ORDERS.fields]


def _dealt(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines by order_id with ``_row``, a digest of the whole row; a task gets about as many lines in every table."""
    values = [F.col(c) for c in ORDER_COLUMNS]
    row = F.xxhash64(*values, *(v.isNull() for v in values))
    return lines.withColumn("_row", row).repartition(tasks or tasks_for(lines), "order_id")


def load_orders(lines: DataFrame) -> DataFrame:
    """The loaded orders: one row per order_id whose copies are all identical.

    Only the key, the digest and the columns that a report uses are shuffled;
    unused columns are pruned.
    """
    others = [F.first(c).alias(c) for c in ORDER_COLUMNS if c != "order_id"]
    grouped = _dealt(lines).groupBy("order_id").agg((F.min("_row") == F.max("_row")).alias("_same"), *others)
    return grouped.where("_same").select(*ORDER_COLUMNS)


def repeated_ids(lines: DataFrame) -> DataFrame:
    """``id``, a hash of each order_id that more than one line has, and the number of its ``lines``; only hashes are shuffled."""
    ids = lines.select(F.xxhash64("order_id").alias("id")).repartition(tasks_for(lines), "id")
    return ids.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")


def lines_with(lines: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Lines whose order_id is in ``ids`` (``left_semi``) or isn't (``left_anti``); each task holds all ids, and no line is shuffled."""
    return lines.join(F.broadcast(ids.select("id")), F.xxhash64("order_id") == F.col("id"), how)


def sorted_out(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """The loaded orders, and every raw line of an order_id with conflicting versions, told apart by ``conflicting``."""
    order = Window.partitionBy("order_id")
    versions = _dealt(lines, tasks).withColumns(
        {"conflicting": F.min("_row").over(order) != F.max("_row").over(order), "_copy": F.row_number().over(order.orderBy("order_id"))}
    )
    return versions.where("conflicting or _copy = 1").select(*ORDER_COLUMNS, "conflicting")


def duplicate_order_keys(lines: DataFrame) -> DataFrame:
    """order_ids held by two or more raw rows: ``copies`` and distinct ``versions``.

    Rows are known by a digest (NULL equal to NULL), so only it and the key are
    shuffled.  Only keys with more than one row are kept.
    """
    per_version = _dealt(lines).groupBy("order_id", "_row").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("order_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def _money(c: str | Column) -> Column:
    return round_half_up(exact_sum(c), 2)


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def order_date_range(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.min("order_date").alias("earliest_order"), F.max("order_date").alias("latest_order")
    )


def distinct_countries(orders: DataFrame) -> DataFrame:
    """Distinct country values as stored, in code-point order."""
    return orders.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def revenue_by_country(orders: DataFrame) -> DataFrame:
    """Per country: orders, units, revenue, profit, mean line value, revenue share."""
    agg = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_qty").cast("bigint").alias("total_units"),
        exact_sum("revenue").alias("_revenue"),
        _money("net_revenue").alias("total_net_revenue"),
        round_half_up(exact_mean("revenue"), 2).alias("avg_order_value"),
    )
    # The grand total comes from the aggregate (one row per country) rather than a second scan.
    grand = F.sum("_revenue").over(Window.partitionBy())
    return agg.select(
        "country",
        "total_orders",
        "total_units",
        round_half_up("_revenue", 2).alias("total_revenue"),
        "total_net_revenue",
        "avg_order_value",
        round_half_up(F.try_divide(F.col("_revenue") * F.lit(100.0), grand), 2).alias(
            "revenue_share_pct"
        ),
    ).orderBy(F.col("total_revenue").desc())


def revenue_by_model(orders: DataFrame) -> DataFrame:
    """Per model: orders, units, revenue, profit, unweighted mean margin in percent."""
    return (
        orders.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_qty").cast("bigint").alias("total_units"),
            _money("revenue").alias("total_revenue"),
            _money("net_revenue").alias("total_net_revenue"),
            round_half_up(exact_mean("margin_pct", 8) * F.lit(100.0), 2).alias("avg_margin_pct"),
        )
        .orderBy(F.col("total_revenue").desc())
    )


def shipping_overview(orders: DataFrame) -> DataFrame:
    return orders.agg(
        round_half_up(F.avg(F.col("days_to_ship").cast("double")), 1).alias("avg_days_to_ship"),
        F.min("days_to_ship").alias("fastest_shipment"),
        F.max("days_to_ship").alias("slowest_shipment"),
    )


def shipping_by_country(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("country")
        .agg(
            round_half_up(F.avg(F.col("days_to_ship").cast("double")), 1).alias("avg_days_to_ship"),
            F.min("days_to_ship").alias("fastest"),
            F.max("days_to_ship").alias("slowest"),
        )
        .orderBy(F.col("avg_days_to_ship").asc_nulls_first())
    )


def fast_orders(orders: DataFrame, max_days: int = 3, num_partitions: int | None = None) -> DataFrame:
    """Lines shipped within ``max_days`` days (negative entries included), fastest first.

    Lines that took as long are in order of their ids, so that many tasks can share them.
    """
    fast = orders.where(F.col("days_to_ship") <= max_days)
    columns = ["order_id", "customer_name", "country", "order_date", "ship_date", "days_to_ship"]
    return in_order(fast.select(*columns), [F.col("days_to_ship"), F.col("order_id")], num_partitions)


def margin_overview(orders: DataFrame) -> DataFrame:
    m = F.col("margin_pct")
    return orders.agg(
        round_half_up(exact_mean(m, 8) * F.lit(100.0), 2).alias("avg_margin_pct"),
        round_half_up(F.min(m) * F.lit(100.0), 2).alias("min_margin_pct"),
        round_half_up(F.max(m) * F.lit(100.0), 2).alias("max_margin_pct"),
    )


def margin_by_model(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("model")
        .agg(
            round_half_up(exact_mean("margin_pct", 8) * F.lit(100.0), 2).alias("avg_margin_pct"),
            _money("net_revenue").alias("total_profit"),
        )
        .orderBy(F.col("avg_margin_pct").desc())
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (customer, country) groups with the largest revenue.

    A partial aggregate collapses each task's rows of the hot fleet buyer to
    one row before the shuffle; the top ``k`` is a ``TakeOrderedAndProject``
    (a per-task top ``k`` merged once).  Ties break by name, then country.
    """
    return (
        orders.groupBy("customer_name", "country")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_qty").cast("bigint").alias("total_units"),
            exact_sum("revenue").alias("_revenue"),
        )
        .orderBy(F.col("_revenue").desc(), "customer_name", "country")
        .limit(k)
        .select(
            "customer_name",
            "country",
            "orders",
            "total_units",
            round_half_up("_revenue", 2).alias("total_revenue"),
        )
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` of the order date (NULL dates one group)."""
    return (
        orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_qty").cast("bigint").alias("total_units"),
            _money("revenue").alias("total_revenue"),
            _money("net_revenue").alias("total_profit"),
        )
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def running_revenue(orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Cumulative revenue in ``(order_date, order_id)`` order, NULL dates first.

    Strings order by code point, so 'SO10-2' precedes 'SO9-1'.  Uses the
    range-partitioned :func:`running_total`, not a single-task window, and
    keeps its order.
    """
    rows = orders.select("order_date", "order_id", "revenue")
    out = running_total(rows, ["order_date", "order_id"], "revenue", "_running", 2, num_partitions)
    return out.select(
        "order_date",
        "order_id",
        "revenue",
        round_half_up("_running", 2).alias("running_total_revenue"),
    )


def _country_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("country").agg(exact_sum("revenue").alias("_total"))


def country_rank(orders: DataFrame) -> DataFrame:
    """Countries ranked by unrounded revenue; ties share a rank.

    The rank window runs over the per-country aggregate (one row per
    country), never over order lines.
    """
    ranked = _country_totals(orders).withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("_total").desc())).cast("bigint")
    )
    return ranked.select(
        "country", round_half_up("_total", 2).alias("total_revenue"), "revenue_rank"
    )


def order_vs_country_average(orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each line's revenue against the mean line revenue of its country.

    Inside a country the order by revenue is also that by difference, so lines are sorted before the differences are added.
    """
    rows = orders.select("order_id", "customer_name", "country", "revenue")
    with_mean = attach_group_mean(rows, "country", "revenue", "_mean")
    order = [F.col("country").asc_nulls_first(), F.col("revenue").desc(), F.col("order_id")]
    return in_order(with_mean, order, num_partitions).select(
        "order_id",
        "customer_name",
        "country",
        "revenue",
        round_half_up("_mean", 2).alias("country_avg_revenue"),
        round_half_up(F.col("revenue") - F.col("_mean"), 2).alias("diff_from_country_avg"),
    )


def above_average_countries(orders: DataFrame) -> DataFrame:
    """Countries whose revenue exceeds the mean of all country totals."""
    totals = _country_totals(orders)
    mean = F.avg("_total").over(Window.partitionBy())
    return (
        totals.withColumn("_mean", mean)
        .where(F.col("_total") > F.col("_mean"))
        .select("country", round_half_up("_total", 2).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc())
    )


def order_line_checks(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Loaded lines whose dates or amounts contradict each other.

    ``problems`` names the failed checks in a fixed order; a NULL operand
    skips a check.
    """
    qty = F.col("order_qty")
    price = F.col("item_price")
    checks = [
        ("order_date", F.col("order_date").isNull()),
        ("days_to_ship", F.col("days_to_ship") < 0),
        (
            "ship_date",
            F.col("ship_date") != F.date_add(F.col("order_date"), F.col("days_to_ship")),
        ),
        ("revenue", F.abs(F.col("revenue") - price * qty) > tolerance),
        (
            "net_revenue",
            F.abs(F.col("net_revenue") - (price - F.col("item_cost")) * qty) > tolerance,
        ),
        ("margin_pct", (price > 0) & F.col("margin_pct").isNull()),
    ]
    problems = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return (
        orders.select("order_id", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def customer_repeat_rate(orders: DataFrame) -> DataFrame:
    """Per country: customers who ordered in two or more months, and their share of revenue.

    Lines are first summed per customer, with a partial aggregate, so a customer
    with very many lines costs one row per task.
    """
    month = F.trunc("order_date", "month")
    customers = orders.groupBy("customer_name", "country").agg(
        F.coalesce(F.min(month) < F.max(month), F.lit(False)).alias("_repeat"), exact_sum("revenue").alias("_revenue")
    )
    counted = customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("_repeat").alias("repeat_customers"),
        exact_sum("_revenue").alias("_all"),
        exact_sum(F.when(F.col("_repeat"), F.col("_revenue"))).alias("_repeated"),
    )
    return counted.select(
        "country",
        "customers",
        "repeat_customers",
        (F.col("repeat_customers") * F.lit(100.0) / F.col("customers")).alias("repeat_rate_pct"),
        F.try_divide(F.coalesce("_repeated", F.lit(0.0)) * 100, F.col("_all")).alias("repeat_revenue_share_pct"),
    )


def order_models(orders: DataFrame) -> DataFrame:
    """The different models of each order; its lines have ids that are equal up to the last ``-``."""
    line = F.coalesce("order_id", F.lit(""))
    order = F.when(F.instr(line, "-") > 0, F.regexp_extract(line, "(?s)^.*-", 0)).otherwise(line)
    return orders.groupBy(order.alias("_order")).agg(F.collect_set("model").alias("_models"))


def product_bundles(baskets: DataFrame, least_share: float = 0.0002, least_size: int = 3) -> DataFrame:
    """Sets of ``least_size`` or more models that a share of all orders holds together.

    ``baskets`` is what ``order_models`` returns, best written as a table, as it is read a few
    times.  FP-growth finds the sets without spelling out those that are too rare.
    ``lift`` compares a set's orders with those expected if its models were bought
    independently.  A share of all orders, not a fixed number, keeps the list short as
    orders grow.
    """
    held = baskets.where(F.size("_models") > 0)
    total = held.count()
    if not total:
        return held.select(F.col("_models").alias("models"), F.lit(0).cast("bigint").alias("orders"), F.lit(0.0).alias("lift"))
    sets = FPGrowth(itemsCol="_models", minSupport=least_share).fit(held).freqItemsets
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_model"), (F.col("freq") / total).alias("_share"))
    large = sets.where(F.size("items") >= least_size).select(F.array_sort("items").alias("models"), F.col("freq").alias("orders"))
    shares = large.withColumn("_model", F.explode("models")).join(single, "_model").groupBy("models", "orders").agg(F.product("_share").alias("_chance"))
    return shares.select("models", "orders", (F.col("orders") / total / F.col("_chance")).alias("lift"))


def models_bought_together(orders: DataFrame) -> DataFrame:
    """How often two models share an order, and how that compares with chance (``lift``).

    Each order gives one row per pair of its models, one per model (a pair with
    itself) and one for the order; a single aggregate counts all three.  The
    windows run over these counts, at most one row per pair of models.
    """
    baskets = order_models(orders)
    pair = "struct<model_a:string,model_b:string>"
    own = F.array(F.struct(F.lit(None).alias("model_a"), F.lit(None).alias("model_b")).cast(pair))
    pairs = F.transform("_models", lambda a: F.transform(F.filter("_models", lambda b: b >= a), lambda b: F.struct(a.alias("model_a"), b.alias("model_b"))))
    counts = baskets.select(F.explode(F.concat(own, F.flatten(pairs))).alias("_pair")).groupBy("_pair.model_a", "_pair.model_b").agg(F.count(F.lit(1)).alias("orders_together"))
    alone = F.when(F.col("model_a") == F.col("model_b"), F.col("orders_together"))
    counts = counts.withColumns(
        {
            "_orders": F.max(F.when(F.col("model_a").isNull(), F.col("orders_together"))).over(Window.partitionBy()),
            "orders_a": F.max(alone).over(Window.partitionBy("model_a")),
            "orders_b": F.max(alone).over(Window.partitionBy("model_b")),
        }
    )
    lift = F.col("orders_together").cast("double") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.where("model_a < model_b").select("model_a", "model_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def ship_time_percentiles(orders: DataFrame) -> DataFrame:
    """Median and 90th percentile of days to ship per country and month of the order.

    Exact percentiles keep a count per distinct number of days, so the state of a
    group doesn't grow with its lines.
    """
    days = F.col("days_to_ship")
    return (
        orders.groupBy("country", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count(days).alias("shipped_lines"), F.percentile(days, [0.5, 0.9]).alias("_days"))
        .select("country", "month", "shipped_lines", F.col("_days")[0].alias("median_days"), F.col("_days")[1].alias("p90_days"))
    )
