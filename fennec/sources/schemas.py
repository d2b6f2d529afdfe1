"""Declared schemas of the source tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns without schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

CREDIT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("applicant_name", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("existing_monthly_debt", T.DoubleType()),
        T.StructField("loan_amount_requested", T.DoubleType()),
        T.StructField("vehicle_value", T.DoubleType()),
        T.StructField("vehicle_year", T.IntegerType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("months_at_job", T.IntegerType()),
        T.StructField("previous_repo", T.BooleanType()),
        T.StructField("savings_balance", T.DoubleType()),
        T.StructField("income_type", T.StringType()),
        T.StructField("co_applicant_score", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)

AUTO_APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("application_date", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("credit_tier", T.StringType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("ltv_ratio", T.DoubleType()),
        T.StructField("dti_ratio", T.DoubleType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("decision", T.StringType()),
    ]
)

LOAN_PERFORMANCE = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("funded_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("remaining_balance", T.DoubleType()),
        T.StructField("monthly_payment", T.DoubleType()),
    ]
)

BIKE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("item_cost", T.DoubleType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("days_to_ship", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("order_qty", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("margin_pct", T.DoubleType()),
    ]
)

LOAN_STATUS_HISTORY = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("days_past_due", T.IntegerType()),
    ]
)

#: The tables that the table profile counts.
SCHEMAS: dict[str, T.StructType] = {
    "credit_requests": CREDIT_REQUESTS,
    "auto_applications": AUTO_APPLICATIONS,
    "loan_performance": LOAN_PERFORMANCE,
    "bike_orders": BIKE_ORDERS,
}

# Key column of each table, used by the key checks.
KEYS: dict[str, str] = {
    "credit_requests": "request_id",
    "auto_applications": "application_id",
    "loan_performance": "loan_id",
    "bike_orders": "order_id",
}
