"""How loans end: survival by age, losses still to come, and the yield of each funding month.

All three read the usable servicing reports (``servicing.clean_history``).  A loan
ends with its first default, charge-off or payoff.  What differs per loan is first
summed over loans that are alike, so the steps over months work on small tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.functions.rounding import exact_sum
from fennec.plans.servicing import delinquency_stage, has_schedule, stage_moves

LOSS_STATUSES = ("Default", "Charged Off")
PAID_OFF = "Paid Off"
#: Halvings of the interval that holds a monthly rate.
ROOT_STEPS = 64


def loan_ends(clean: DataFrame) -> DataFrame:
    """Per loan with a report: ``ended`` ('default', 'payoff' or NULL) and ``months``, its age then or at its last report.

    Loans without a funding date have no age and are left out.
    """
    ended = F.when(F.col("status").isin(*LOSS_STATUSES), "default").when(F.col("status") == PAID_OFF, "payoff")
    first = F.min(F.when(ended.isNotNull(), F.struct("as_of_date", "months_on_book", ended.alias("ended")))).alias("_end")
    aged = clean.where(F.col("months_on_book").isNotNull())
    ends = aged.groupBy("loan_id").agg(first, F.max("months_on_book").alias("_last"))
    return ends.select("loan_id", F.col("_end.ended").alias("ended"), F.coalesce("_end.months_on_book", "_last").alias("months"))


def loan_survival(clean: DataFrame) -> DataFrame:
    """Share of loans alive, defaulted and paid off at each age.

    A loan whose reports stop counts among those at risk up to its last report
    (the Kaplan-Meier estimate; defaults and payoffs compete for the same loans).
    The windows run over one row per month of age.
    """
    ends = loan_ends(clean)
    start = clean.sparkSession.range(1).select(F.lit(0).alias("months"), F.lit(None).cast("string").alias("ended"), F.lit(0).alias("_one"))
    counts = ends.select("months", "ended", F.lit(1).alias("_one")).unionByName(start).groupBy("months").agg(
        F.sum("_one").alias("_left"),
        F.count_if(F.col("ended") == "default").alias("defaults"),
        F.count_if(F.col("ended") == "payoff").alias("payoffs"),
    )
    age = Window.partitionBy().orderBy("months")
    later = age.rowsBetween(0, Window.unboundedFollowing)
    # Months in which no loan leaves repeat the number at risk of the next month that has one.
    filled = counts.withColumns({"_before": F.coalesce(F.lag("months").over(age), F.lit(-1)), "at_risk": F.sum("_left").over(later)})
    filled = filled.withColumn("months_on_book", F.explode(F.sequence(F.col("_before") + 1, "months"))).where("at_risk > 0")
    here = F.col("months_on_book") == F.col("months")
    monthly = filled.select("months_on_book", "at_risk", *(F.when(here, F.col(c)).otherwise(0).alias(c) for c in ("defaults", "payoffs")))

    so_far = Window.partitionBy().orderBy("months_on_book")
    stays = 1 - (F.col("defaults") + F.col("payoffs")) / F.col("at_risk")
    alive = monthly.withColumn("alive_pct", 100 * F.product(stays).over(so_far))
    before = alive.withColumn("_alive", F.lag("alive_pct", 1, 100.0).over(so_far))
    ended = (F.sum(F.col("_alive") * F.col(c) / F.col("at_risk")).over(so_far).alias(name) for c, name in (("defaults", "default_pct"), ("payoffs", "payoff_pct")))
    return before.select("months_on_book", "at_risk", "defaults", "payoffs", "alive_pct", *ended)


def loss_shares(moves: dict[tuple[str, str], int], stages: list[str], months: int) -> np.ndarray:
    """The share of its balance that a loan in each stage is expected to lose, by months left (from 1).

    ``moves`` counts loans per pair of stages.  A loss in month t of R costs what is
    left of an evenly shrinking balance, (R - t + 1) / R.
    """
    place = {stage: k for k, stage in enumerate(stages)}
    step = np.zeros((len(stages), len(stages)))
    for (start, end), loans in moves.items():
        step[place[start], place[end]] = loans
    for stage, k in place.items():
        if stage in (*LOSS_STATUSES, PAID_OFF) or not step[k].sum():
            step[k] = np.arange(len(stages)) == k
    step /= step.sum(axis=1, keepdims=True)
    lost = np.array([stage in LOSS_STATUSES for stage in stages], float)
    total, shares = np.zeros(len(stages)), []
    for month in range(1, months + 1):
        lost = step @ lost  # the chance to be lost by this month
        total = total + lost
        shares.append(total / month)
    return np.array(shares).reshape(months, len(stages))


def standing_loans(joined: DataFrame, clean: DataFrame) -> DataFrame:
    """Funded loans with an application and a report: their present ``stage``, ``months_left`` and ``balance``."""
    latest = clean.where(F.col("months_on_book").isNotNull()).groupBy("loan_id").agg(F.max_by(F.struct(delinquency_stage().alias("stage"), "months_on_book"), "as_of_date").alias("_now"))
    left = F.greatest(F.col("term_months") - F.col("_now.months_on_book"), F.lit(1)).alias("months_left")
    return joined.join(latest, "loan_id").select("loan_id", "_now.stage", left, F.coalesce("remaining_balance", F.lit(0.0)).alias("balance"))


def loans_without_forecast(loans: DataFrame, joined: DataFrame, clean: DataFrame) -> DataFrame:
    """Loans without an application or a usable report, and which of the two they lack."""
    has = [joined.select("loan_id", F.lit(True).alias("has_application")).distinct(), clean.select("loan_id", F.lit(True).alias("has_history")).distinct()]
    checked = loans.select("loan_id", "application_id").join(has[0], "loan_id", "left").join(has[1], "loan_id", "left")
    checked = checked.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("has_application", "has_history")})
    return checked.where("not (has_application and has_history)")


def lifetime_loss_forecast(joined: DataFrame, clean: DataFrame) -> DataFrame:
    """Balance and expected loss of today's loans by the delinquency stage they are in.

    Each month a loan moves as loans in its stage have moved so far.  The counts of
    moves, one row per pair of stages, come to the driver, which steps the small
    matrix month by month; the loans meet its result by stage and months left.
    """
    spark = clean.sparkSession
    alike = standing_loans(joined, clean).groupBy("stage", "months_left").agg(F.count(F.lit(1)).alias("loans"), exact_sum("balance").alias("balance"))
    moves = {(r.from_stage, r.to_stage): r.loans for r in stage_moves(clean).groupBy("from_stage", "to_stage").agg(F.count(F.lit(1)).alias("loans")).collect()}
    present = alike.groupBy("stage").agg(F.max("months_left").alias("months")).collect()
    stages = sorted({s for pair in moves for s in pair} | {r.stage for r in present})
    shares = loss_shares(moves, stages, max((r.months for r in present), default=0))
    rows = [(stage, month + 1, float(shares[month, k])) for k, stage in enumerate(stages) for month in range(len(shares))]
    table = spark.createDataFrame(rows, "stage string, months_left int, _share double")
    return alike.join(table, ["stage", "months_left"]).groupBy("stage").agg(
        F.sum("loans").alias("loans"), exact_sum("balance").alias("balance"), F.sum(F.col("balance") * F.col("_share")).alias("expected_loss")
    )


def _owed(amount: Column, rate: Column, term: Column, paid: Column) -> Column:
    """Principal still owed after ``paid`` of ``term`` level payments at the monthly ``rate``."""
    growth, left = F.log1p(rate), F.greatest(term - paid, F.lit(0))
    return F.when(rate == 0, amount * left / term).otherwise(amount * F.expm1(-growth * left) / F.expm1(-growth * term))


def monthly_rate(flows: Column) -> Column:
    """The rate per month at which ``flows`` (months 0, 1, ...) are worth nothing, or NULL unless exactly one exists.

    The first flow must be the only one below 0.  The value of the flows then rises with the
    discount factor, so halving an interval that holds the factor finds it.
    """
    spent, later = -flows[0], F.slice(flows, 2, F.greatest(F.size(flows) - 1, F.lit(1)))
    # No factor above this one is needed: with it, a single later flow repays everything.
    enough = F.array_min(F.transform(later, lambda x, t: F.when(x > 0, F.pow(spent / x, 1 / (t + 1)))))
    back = F.reverse(flows)

    def halve(held: Column, _: Column) -> Column:
        middle = (held["low"] + held["high"]) / 2
        worth = F.aggregate(back, F.lit(0.0), lambda total, x: total * middle + x)
        return F.struct(F.when(worth < 0, middle).otherwise(held["low"]).alias("low"), F.when(worth < 0, held["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), enough.alias("high"))
    factor = F.aggregate(F.sequence(F.lit(1), F.lit(ROOT_STEPS)), start, halve, lambda held: (held["low"] + held["high"]) / 2)
    return F.when((spent > 0) & enough.isNotNull(), 1 / factor - 1)


def loan_yield(joined: DataFrame, clean: DataFrame) -> DataFrame:
    """Yearly yield of the loans of each funding month, from what borrowers paid until their loans ended.

    A loan pays its schedule until it ends.  A payoff brings in all principal still owed with that
    month's interest, a default nothing more, and a loan that still runs counts with the principal
    owed at its last report.  Payments are in proportion to the amount, so loans with one funding
    month, rate, term and end are summed before their months are spread out.
    """
    rate, term, months = F.col("interest_rate") / 1200, F.col("term_months"), F.col("months")
    cohort = F.date_format("funded_date", "yyyy-MM").alias("cohort")
    alike = joined.where(has_schedule()).join(loan_ends(clean), "loan_id").groupBy(cohort, "interest_rate", "term_months", "ended", "months").agg(
        F.count(F.lit(1)).alias("_loans"), exact_sum("loan_amount").alias("_amount")
    )
    amount, month = F.col("_amount"), F.col("_month")
    level = F.when(rate == 0, amount / term).otherwise(amount * rate / -F.expm1(-F.log1p(rate) * term))
    runs_to = F.when(F.col("ended").isNull(), months).otherwise(months - 1)  # the last month with a scheduled payment
    paid = F.when((month >= 1) & (month <= runs_to) & (month <= term), level).otherwise(0.0)
    payoff = F.when(months == 0, amount).otherwise(_owed(amount, rate, term, months - 1) * (1 + rate))
    final = F.when(F.col("ended") == "payoff", payoff).when(F.col("ended").isNull(), _owed(amount, rate, term, months)).otherwise(0.0)
    flow = F.when(month == 0, -amount).otherwise(0.0) + paid + F.when(month == months, final).otherwise(0.0)
    spread = alike.withColumn("_month", F.explode(F.sequence(F.lit(0), months))).withColumn("_flow", flow)
    first = month == 0
    flows = spread.groupBy("cohort", "_month").agg(F.sum("_flow").alias("_flow"), F.sum(F.when(first, F.col("_loans"))).alias("_loans"), F.sum(F.when(first, amount)).alias("_amount"))
    cohorts = flows.groupBy("cohort").agg(
        F.sum("_loans").alias("loans"),
        exact_sum("_amount").alias("lent"),
        F.transform(F.array_sort(F.collect_list(F.struct("_month", "_flow"))), lambda x: x["_flow"]).alias("_flows"),
    )
    return cohorts.select("cohort", "loans", "lent", (100 * (F.pow(1 + monthly_rate(F.col("_flows")), 12) - 1)).alias("annual_yield_pct"))
