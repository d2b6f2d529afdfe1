"""What a loan's status was, and for how long: spells of one stage, and the status on each due date.

Both reports read the usable servicing reports (``servicing.clean_history``), which
hold one report per loan and date, and run inside one shuffle by loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.plans.servicing import delinquency_stage


def delinquency_spells(clean: DataFrame) -> DataFrame:
    """Longest runs of a loan's reports with one delinquency stage, and the stage that follows.

    A report starts a spell if the one before it has another stage; the spells
    before a report number its spell.
    """
    loan = Window.partitionBy("loan_id").orderBy("as_of_date")
    staged = clean.select("loan_id", "as_of_date", delinquency_stage().alias("stage"))
    changed = staged.withColumn("_starts", (~F.col("stage").eqNullSafe(F.lag("stage").over(loan))).cast("int"))
    spells = changed.withColumn("_spell", F.sum("_starts").over(loan)).groupBy("loan_id", "_spell").agg(
        F.first("stage").alias("stage"),
        F.min("as_of_date").alias("start_date"),
        F.max("as_of_date").alias("end_date"),
        F.count(F.lit(1)).alias("reports"),
    )
    following = F.lead("stage").over(Window.partitionBy("loan_id").orderBy("_spell"))
    return spells.select("loan_id", "stage", "start_date", "end_date", "reports", following.alias("next_stage"))


def _first_due(day: Column) -> Column:
    """Number of the first payment due on or after ``day``; payment k is due k months after funding."""
    months = ((F.year(day) - F.year("funded_date")) * 12 + F.month(day) - F.month("funded_date")).cast("int")
    return months + (F.add_months("funded_date", months) < day).cast("int")


def status_when_due(joined: DataFrame, clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every payment due so far, with the latest report of its loan on that day.

    ``joined`` holds funded loans with their applications.  A report holds from its
    date to the day before the next one, so the payments due in between follow from
    the dates alone: reports and payments are never joined.  A row without a date
    stands for the time before a loan's first report.  Payments run up to the latest
    report of any loan.  ``tasks`` is the number of tasks that share the loans
    (default: as the session has it).
    """
    loans = joined.select("loan_id", "funded_date", "term_months", F.col("monthly_payment").alias("amount"), F.lit(True).alias("_loan"))
    reports = clean.where(F.col("as_of_date").isNotNull()).select("loan_id", "as_of_date", "status", "days_past_due")
    events = loans.unionByName(reports, allowMissingColumns=True)
    events = events.repartition(tasks, "loan_id") if tasks else events
    whole, ordered = Window.partitionBy("loan_id"), Window.partitionBy("loan_id").orderBy(F.col("as_of_date").asc_nulls_first())
    known = {c: F.first(c, ignorenulls=True).over(whole) for c in ("funded_date", "term_months", "amount", "_loan")}
    latest = clean.agg(F.max("as_of_date")).scalar()
    held = events.withColumns(known | {"_until": F.lead("as_of_date").over(ordered)}).where("_loan")
    held = held.withColumn("_until", F.coalesce("_until", F.date_add(latest, 1)))
    first = F.when(F.col("as_of_date").isNull(), 1).otherwise(F.greatest(F.lit(1), _first_due(F.col("as_of_date"))))
    last = F.least(F.col("term_months"), _first_due(F.col("_until")) - 1)
    paid = held.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    numbered = paid.withColumn("payment_no", F.explode(F.sequence("_first", "_last")))
    due = F.add_months("funded_date", F.col("payment_no")).alias("due_date")
    return numbered.select("loan_id", "payment_no", due, "amount", "as_of_date", "status", "days_past_due")
