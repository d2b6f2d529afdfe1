"""Curated loads: the loaded orders table and the funded-loan table.

Both loads validate what files cannot enforce -- keys and references --
and write their outputs in ``overwrite`` mode, so a rerun replaces rather
than adds rows.  Writing the result also cuts the lineage for every report
that reads it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.operators.dealing import ROWS_PER_TASK
from fennec.plans.portfolio import funded
from fennec.plans.sales import ORDER_COLUMNS, lines_with, repeated_ids, sorted_out
from fennec.plans.underwriting import distinct_requests
from fennec.sources.io import create_table, key_violations, write_report
from fennec.sources.schemas import BIKE_ORDERS


#: Hashes of repeated order_ids that each task may hold, about 100 MB.
MOST_HELD = 2_000_000


@dataclass
class PortfolioLoad:
    funded_loans: DataFrame
    orphan_loans: DataFrame
    repeated_application_ids: DataFrame
    repeated_loan_ids: DataFrame


FUNDED_COLUMNS = [
    "loan_id", "application_id", "funded_date", "status", "days_past_due", "remaining_balance",
    "monthly_payment", "application_date", "state", "credit_score", "credit_tier", "loan_amount",
    "term_months", "ltv_ratio", "dti_ratio", "interest_rate", "decision",
]


def portfolio_load(apps: DataFrame, loans: DataFrame) -> PortfolioLoad:
    """Funded loans with their application data, plus the validation reports."""
    orphans = loans.join(apps.select("application_id"), "application_id", "left_anti")
    return PortfolioLoad(
        funded_loans=funded(apps, loans).select(*FUNDED_COLUMNS),
        orphan_loans=orphans,
        repeated_application_ids=key_violations(apps, "application_id"),
        repeated_loan_ids=key_violations(loans, "loan_id"),
    )


def write_portfolio_load(result: PortfolioLoad, out_dir: str) -> None:
    write_report(result.funded_loans, f"{out_dir}/funded_loans")
    write_report(result.orphan_loans, f"{out_dir}/quarantine_orphan_loans")
    write_report(result.repeated_application_ids, f"{out_dir}/repeated_application_ids")
    write_report(result.repeated_loan_ids, f"{out_dir}/repeated_loan_ids")


def sales_load(spark: SparkSession, lines: DataFrame, out_dir: str, base_dir: str) -> DataFrame:
    """Load order lines into the typed orders table and quarantine conflicts.

    The catalog table is named ``orders_`` and a digest of the input folder, so
    inputs never mix.  It is declared once and points at the newest load; an
    earlier load's files stay readable.  Only lines that share an order_id are
    shuffled, to compare them; the others are copied as they are read.  If more than
    ``MOST_HELD`` order_ids repeat, all lines are shuffled.  All are written once, in two
    folders of ``out_dir/lines``; those of conflicting order_ids are then copied to
    ``out_dir/quarantine``.  Returns the loaded rows.
    """
    location, table = f"{out_dir}/lines/conflicting=false", f"orders_{hashlib.sha1(base_dir.encode()).hexdigest()[:10]}"
    create_table(spark, table, location, BIKE_ORDERS)
    write_report(repeated_ids(lines), f"{out_dir}/repeated_ids")
    repeated = spark.read.schema("id long, lines long").parquet(f"{out_dir}/repeated_ids")
    n_ids, n_lines = repeated.agg(F.count("id"), F.coalesce(F.sum("lines"), F.lit(0))).first()
    few = n_ids <= MOST_HELD
    compared = sorted_out(lines_with(lines, repeated, "left_semi"), 1 + n_lines // ROWS_PER_TASK) if few else sorted_out(lines)
    compared.write.mode("overwrite").partitionBy("conflicting").parquet(f"{out_dir}/lines")
    if few:
        write_report(lines_with(lines, repeated, "left_anti").select(*ORDER_COLUMNS), location, mode="append")
    written = spark.read.schema(T.StructType([*BIKE_ORDERS, T.StructField("conflicting", T.BooleanType())])).parquet(f"{out_dir}/lines")
    write_report(written.where("conflicting").select(*ORDER_COLUMNS), f"{out_dir}/quarantine")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return written.where("not conflicting").select(*ORDER_COLUMNS)


def request_validation(requests: DataFrame) -> DataFrame:
    """Distinct requests with inputs that make no sense, and the names of all such inputs.

    Stricter than underwriting, which only stops at inputs that it can't divide by:
    an income, a vehicle value or a term below 0 is reported too.  A missing term is
    fine, as the policy has a default for it.
    """
    missing = ("credit_score", "existing_monthly_debt", "loan_amount_requested", "vehicle_year")
    positive = ("annual_income", "vehicle_value")
    checked = ("credit_score", "annual_income", "existing_monthly_debt", "loan_amount_requested", "vehicle_value", "vehicle_year", "term_months")
    wrong = {c: F.col(c).isNull() for c in missing} | {c: F.col(c).isNull() | (F.col(c) <= 0) for c in positive} | {"term_months": F.col("term_months") <= 0}
    problems = F.array_compact(F.array(*(F.when(wrong[c], F.lit(c)) for c in checked)))
    return distinct_requests(requests).select("request_id", problems.alias("problems")).where(F.size("problems") > 0)
