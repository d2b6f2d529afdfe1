"""Loan seasoning from the servicer's status history, and scheduled payments.

``checked_history`` tells usable reports from those to quarantine.  The roll
rates and the default curve read the usable ones (``clean_history``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.functions.rounding import exact_sum
from fennec.operators.dealing import tasks_for

FINAL_STATUSES = ("Paid Off", "Charged Off", "Default")
CLEAN_COLUMNS = ["loan_id", "as_of_date", "status", "days_past_due", "funded_date", "months_on_book"]


def _months(c: str) -> Column:
    """Calendar months since year 0."""
    return F.year(c) * 12 + F.month(c)


def _first_day(c: str) -> Column:
    return F.trunc(c, "month")


def checked_history(history: DataFrame, loans: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every distinct report with its loan's funding date, months on book and ``reason``.

    ``reason`` is NULL for a usable report.  The one shuffle is by loan, over ``tasks``
    tasks (default: by the number of reports), so whatever follows per loan needs no
    other.  Inside a task, reports are sorted once and compared with their neighbours.
    """
    tasks = tasks or tasks_for(history)
    date = Window.partitionBy("loan_id", "as_of_date")
    report = F.struct("status", "days_past_due")
    dealt = history.select("loan_id", "as_of_date", "status", "days_past_due").repartition(tasks, "loan_id")
    compared = dealt.withColumn("_new", (~report.eqNullSafe(F.lag(report).over(date.orderBy("status", "days_past_due")))).cast("int"))
    versions = compared.withColumn("_versions", F.sum("_new").over(date)).where("_new = 1")
    funding = loans.where(F.col("loan_id").isNotNull()).select("loan_id", "funded_date").repartition(tasks, "loan_id")
    funding = funding.groupBy("loan_id").agg(F.min("funded_date").alias("funded_date"), F.lit(True).alias("_known"))
    age = _months("as_of_date") - _months("funded_date")
    reason = (
        F.when(F.col("_versions") > 1, "conflicting reports")
        .when(F.col("_known").isNull(), "unknown loan")
        .when(age < 0, "before the funding month")
    )
    joined = versions.join(funding, "loan_id", "left").withColumns({"months_on_book": age.cast("int"), "reason": reason})
    return joined.select("loan_id", "as_of_date", "status", "days_past_due", "funded_date", "months_on_book", "reason")


def clean_history(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def delinquency_stage() -> Column:
    days = F.col("days_past_due")
    return (
        F.when(F.col("status").isin(*FINAL_STATUSES), F.col("status"))
        .when(days.isNull(), "Unknown")
        .when(days < 1, "Current")
        .when(days <= 29, "1-29")
        .when(days <= 59, "30-59")
        .when(days <= 89, "60-89")
        .otherwise("90+")
    )


def stage_moves(clean: DataFrame) -> DataFrame:
    """Each loan's ``from_stage`` in a month and ``to_stage`` in the next, for months in a row with reports.

    A month's stage is that of its last report.  The window runs over one loan's months.
    """
    monthly = clean.where(F.col("as_of_date").isNotNull()).groupBy("loan_id", _first_day("as_of_date").alias("_month")).agg(
        F.max_by(delinquency_stage(), "as_of_date").alias("from_stage")
    )
    loan = Window.partitionBy("loan_id").orderBy("_month")
    moves = monthly.select("_month", "from_stage", F.lead("from_stage").over(loan).alias("to_stage"), F.lead("_month").over(loan).alias("_next"))
    return moves.where(F.col("_next") == F.add_months("_month", 1)).select(F.date_format("_month", "yyyy-MM").alias("month"), "from_stage", "to_stage")


def delinquency_roll_rates(clean: DataFrame) -> DataFrame:
    """How loans move between delinquency stages from one month to the next, with one row per pair of stages."""
    counts = stage_moves(clean).groupBy("month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy("month", "from_stage"))
    return counts.withColumn("share_pct", F.col("loans") * F.lit(100.0) / total)


def vintage_default_curve(loans: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of each funding month's loans that have defaulted by each month on book.

    A loan counts from its first default on.  The running sum is over one row per
    cohort and month.
    """
    cohorts = (
        loans.groupBy("loan_id").agg(F.min("funded_date").alias("funded_date"))
        .groupBy(_first_day("funded_date").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_loans"))
    )
    latest = clean.agg(F.max(_first_day("as_of_date"))).scalar()
    grid = cohorts.withColumn("_latest", latest).where(F.col("_cohort") <= F.col("_latest")).select(
        "_cohort", "cohort_loans", F.explode(F.sequence(F.lit(0), (_months("_latest") - _months("_cohort")).cast("int"))).alias("months_on_book")
    )
    first = clean.where("status = 'Default'").groupBy("loan_id", _first_day("funded_date").alias("_cohort")).agg(F.min("months_on_book").alias("months_on_book"))
    defaults = first.groupBy("_cohort", "months_on_book").agg(F.count(F.lit(1)).alias("_defaults"))
    so_far = Window.partitionBy("_cohort").orderBy("months_on_book")
    joined = grid.join(defaults, ["_cohort", "months_on_book"], "left")
    summed = joined.withColumn("defaults_to_date", F.coalesce(F.sum("_defaults").over(so_far), F.lit(0)))
    return summed.select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort"),
        "months_on_book",
        "cohort_loans",
        "defaults_to_date",
        (F.col("defaults_to_date") * F.lit(100.0) / F.col("cohort_loans")).alias("default_rate_pct"),
    )


def has_schedule() -> Column:
    known = F.col("funded_date").isNotNull() & (F.col("interest_rate") >= 0) & (F.col("term_months") >= 1)
    return F.coalesce(known, F.lit(False))


def unscheduled_loans(joined: DataFrame) -> DataFrame:
    """Funded loans without a funding date, a usable rate or a term."""
    return joined.where(~has_schedule()).select("loan_id", "application_id", "funded_date", "loan_amount", "interest_rate", "term_months")


def scheduled_cash_flow(joined: DataFrame) -> DataFrame:
    """Payments due per month, split into interest and principal.

    Payments are in proportion to the amount, so loans with one funding month,
    rate and term are summed first; only these sums are spread over months.
    """
    alike = joined.where(has_schedule()).groupBy(_first_day("funded_date").alias("_start"), "interest_rate", "term_months").agg(
        F.count(F.lit(1)).alias("_loans"), exact_sum("loan_amount").alias("_amount")
    )
    growth, term = F.log1p(F.col("interest_rate") / 1200), F.col("term_months")
    level = F.when(growth == 0, F.col("_amount") / term).otherwise(F.col("_amount") * F.col("interest_rate") / 1200 / -F.expm1(-growth * term))
    due = alike.withColumn("_payment", level).withColumn("_k", F.explode(F.sequence(F.lit(1), term)))
    # What is owed before payment k is the value of the payments from k on.
    due = due.withColumn("_interest", F.col("_payment") * -F.expm1(-growth * (term - F.col("_k") + 1)))
    return due.groupBy(F.date_format(F.add_months("_start", F.col("_k")), "yyyy-MM").alias("month")).agg(
        F.sum("_loans").alias("payments"),
        F.sum("_payment").alias("scheduled_payment"),
        F.sum("_interest").alias("interest"),
        F.sum(F.col("_payment") - F.col("_interest")).alias("principal"),
    )
