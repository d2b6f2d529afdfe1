"""Underwriting of loan requests, one decision per distinct request.

Each job appends columns to a table of requests with the
``credit_requests`` columns.  All of them are narrow projections of native
expressions: there is no shuffle apart from counting redelivered copies of a
request once (``distinct_requests``), no Python UDF, and the policy enters
as folded literals.

Numbers stored in a decision record are rounded half to even on the exact
binary value (``round_exact_even``); flag tests always compare the unrounded
values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.functions.rounding import round_exact_even
from fennec.functions.text import money, percent
from fennec.plans.policy import DEFAULT_POLICY, LendingPolicy

HARD_DECLINE_FLAG = "HARD DECLINE — Score below minimum"
UNCLASSIFIED_REASON = "Unable to classify credit score"
NOT_VIABLE_REASON = "Counter amount too far below requested — not viable"

APPROVE = "APPROVE"
CONDITIONAL = "CONDITIONAL APPROVE"
DECLINE = "DECLINE"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Count redelivered copies of a request once.

    A redelivery is an exact copy of the whole row, so keeping any one row
    per ``request_id`` is exact.  This is a hash aggregate on the key with a
    map-side partial step; the key is near-unique, so no task is hot.
    """
    return requests.dropDuplicates(["request_id"])


def _as_of_year(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    return F.year(F.to_date(F.lit(str(as_of))))


def assign_tiers(df: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``credit_tier, tier_premium, max_dti, max_ltv`` by inclusive band.

    A NULL score or one outside every band gives NULL in all four columns.
    """
    score = F.col("credit_score")
    return df.withColumns(
        {
            "credit_tier": policy.tier_field(score, "name"),
            "tier_premium": policy.tier_field(score, "premium"),
            "max_dti": policy.tier_field(score, "max_dti"),
            "max_ltv": policy.tier_field(score, "max_ltv"),
        }
    )


def price_loans(
    df: DataFrame,
    policy: LendingPolicy = DEFAULT_POLICY,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Add ``term``, the term, LTV and age premiums, ``ltv`` and ``rate``.

    ``term`` is ``term_months`` with NULL meaning the policy default.  The
    rate adds base, tier, term, LTV and age premiums left to right, so
    that equal requests have equal doubles.  Any NULL part, or an LTV
    with a zero vehicle value, leaves the rate NULL.
    """
    if "tier_premium" not in df.columns:
        df = assign_tiers(df, policy)
    staged = df.withColumns(
        {
            "term": F.coalesce(F.col("term_months"), F.lit(policy.default_term)),
            "ltv": F.try_divide(F.col("loan_amount_requested"), F.col("vehicle_value")),
            "vehicle_age": _as_of_year(as_of) - F.col("vehicle_year"),
        }
    )
    staged = staged.withColumns(
        {
            "term_premium": policy.term_premium(F.col("term")),
            "ltv_premium": policy.ltv_premium(F.col("ltv")),
            "age_premium": policy.age_premium(F.col("vehicle_age")),
        }
    )
    rate = (
        F.lit(policy.base_rate)
        + F.col("tier_premium")
        + F.col("term_premium")
        + F.col("ltv_premium")
        + F.col("age_premium")
    )
    return staged.withColumn("rate", rate)


def _discount(rate: Column, term: Column) -> Column:
    """``1 - (1 + i)^-n`` with ``i = rate / 12``."""
    return F.lit(1.0) - F.pow(F.lit(1.0) + rate / F.lit(12.0), -term)


def level_payment(principal: Column, rate: Column, term: Column) -> Column:
    """Level monthly payment; ``principal / n`` at a zero rate.

    NULL when the principal is NULL or the term is not positive.
    """
    i = rate / F.lit(12.0)
    annuity = F.try_divide(principal * i, _discount(rate, term))
    return (
        F.when(term <= 0, F.lit(None).cast("double"))
        .when(rate == 0, F.try_divide(principal, term.cast("double")))
        .otherwise(annuity)
    )


def loan_payments(df: DataFrame) -> DataFrame:
    """Add ``proposed_payment`` on the requested amount at ``rate`` and ``term``."""
    return df.withColumn(
        "proposed_payment",
        level_payment(F.col("loan_amount_requested"), F.col("rate"), F.col("term")),
    )


def income_capacity(df: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``gross_monthly_income`` and ``max_loan_by_income``.

    The cap is the principal whose level payment is ``income_ratio_max`` of
    gross monthly income: ``(g * 0.15) * (1 - (1+i)^-n) / i``, or
    ``g * 0.15 * n`` at a zero rate.  NULL for a NULL income or a term that
    is not positive; a zero income gives 0.
    """
    g = F.col("annual_income") / F.lit(12.0)
    rate, term = F.col("rate"), F.col("term")
    max_payment = g * F.lit(policy.income_ratio_max)
    cap = (
        F.when(term <= 0, F.lit(None).cast("double"))
        .when(rate == 0, max_payment * term)
        .otherwise(F.try_divide(max_payment * _discount(rate, term), rate / F.lit(12.0)))
    )
    return df.withColumns({"gross_monthly_income": g, "max_loan_by_income": cap})


def risk_ratios(df: DataFrame) -> DataFrame:
    """Add ``back_end_dti = (existing debt + proposed payment) / monthly income``.

    ``ltv`` (requested / vehicle value) comes from ``price_loans``.  Any NULL
    operand or a zero divisor gives NULL.
    """
    if "gross_monthly_income" not in df.columns:
        df = df.withColumn("gross_monthly_income", F.col("annual_income") / F.lit(12.0))
    return df.withColumn(
        "back_end_dti",
        F.try_divide(
            F.col("existing_monthly_debt") + F.col("proposed_payment"),
            F.col("gross_monthly_income"),
        ),
    )


def priced(
    df: DataFrame,
    policy: LendingPolicy = DEFAULT_POLICY,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Tier, price, payment, income cap and ratios for every request."""
    out = price_loans(assign_tiers(df, policy), policy, as_of)
    out = loan_payments(out)
    out = income_capacity(out, policy)
    return risk_ratios(out)


def policy_flags(df: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the ordered breach messages ``flags`` and ``flag_count``.

    Expects the columns of :func:`priced`.  A score below the hard-decline
    floor gives only the hard-decline flag; a request without a tier gets an
    empty list; otherwise LTV, DTI and income-cap breaches are tested with
    strict ``>`` on unrounded values, and a NULL operand raises no flag.  The
    boolean columns ``ltv_breach``, ``dti_breach`` and ``income_breach`` keep
    the tests themselves, so later rules never parse message text.
    """
    score = F.col("credit_score")
    hard = score < F.lit(policy.hard_decline_score)
    tiered = ~hard & F.col("credit_tier").isNotNull()
    ltv_breach = tiered & F.coalesce(F.col("ltv") > F.col("max_ltv"), F.lit(False))
    dti_breach = tiered & F.coalesce(F.col("back_end_dti") > F.col("max_dti"), F.lit(False))
    income_breach = tiered & F.coalesce(
        F.col("loan_amount_requested") > F.col("max_loan_by_income"), F.lit(False)
    )
    staged = df.withColumns(
        {
            "hard_decline": F.coalesce(hard, F.lit(False)),
            "ltv_breach": ltv_breach,
            "dti_breach": dti_breach,
            "income_breach": income_breach,
        }
    )
    tier = F.col("credit_tier")
    ltv_msg = F.concat(
        F.lit("LTV "), percent("ltv", 1), F.lit(" exceeds "), tier,
        F.lit(" max of "), percent("max_ltv", 0),
    )
    dti_msg = F.concat(
        F.lit("DTI "), percent("back_end_dti", 1), F.lit(" exceeds "), tier,
        F.lit(" max of "), percent("max_dti", 0),
    )
    income_msg = F.concat(
        F.lit("Requested loan "), money("loan_amount_requested"),
        F.lit(" exceeds income-based max "), money("max_loan_by_income"),
    )
    flags = F.when(score.isNull(), F.lit(None)).otherwise(
        F.array_compact(
            F.array(
                F.when(F.col("hard_decline"), F.lit(HARD_DECLINE_FLAG)),
                F.when(F.col("ltv_breach"), ltv_msg),
                F.when(F.col("dti_breach"), dti_msg),
                F.when(F.col("income_breach"), income_msg),
            )
        )
    )
    count = (
        F.col("hard_decline").cast("int")
        + F.col("ltv_breach").cast("int")
        + F.col("dti_breach").cast("int")
        + F.col("income_breach").cast("int")
    )
    return staged.withColumns({"flags": flags, "flag_count": count})


def counter_offers(df: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the counter offer for requests whose only breach is LTV.

    ``counter_amount`` is the least of the DTI headroom loan, the LTV limit
    loan and the income cap, rounded to cents; a cap that can't be computed
    (NULL) doesn't bind.  The counter is viable at no less than
    ``counter_min_share`` of the request.  ``counter_payment`` uses the
    rounded amount at the original unrounded rate.  All four columns are
    NULL for other requests; payment and difference are NULL when the
    counter is not viable.
    """
    only_ltv = F.col("ltv_breach") & ~F.col("dti_breach") & ~F.col("income_breach")
    rate, term = F.col("rate"), F.col("term")
    i = rate / F.lit(12.0)
    headroom = F.col("max_dti") * F.col("gross_monthly_income") - F.col("existing_monthly_debt")
    dti_cap = F.when(
        (headroom > 0) & (i > 0),
        F.try_divide(headroom * _discount(rate, term), i),
    ).otherwise(F.col("loan_amount_requested"))
    ltv_cap = F.col("vehicle_value") * F.col("max_ltv")
    # Raw values get their own columns before rounding, so the rounding
    # expression refers to a column rather than repeating a formula.
    staged = df.withColumns(
        {
            "only_ltv_breach": only_ltv,
            "_counter_raw": F.when(only_ltv, F.least(dti_cap, ltv_cap, F.col("max_loan_by_income"))),
        }
    )
    staged = staged.withColumn("counter_amount", round_exact_even("_counter_raw", 2))
    viable = F.col("counter_amount") >= F.col("loan_amount_requested") * F.lit(
        policy.counter_min_share
    )
    staged = staged.withColumns(
        {
            "viable": F.when(F.col("only_ltv_breach"), viable),
            "_counter_payment_raw": level_payment(F.col("counter_amount"), rate, term),
            "_difference_raw": F.col("loan_amount_requested") - F.col("counter_amount"),
        }
    )
    return staged.withColumns(
        {
            "counter_payment": F.when(F.col("viable"), round_exact_even("_counter_payment_raw", 2)),
            "difference": F.when(F.col("viable"), round_exact_even("_difference_raw", 2)),
        }
    ).drop("_counter_raw", "_counter_payment_raw", "_difference_raw")


def input_problems(df: DataFrame) -> Column:
    """Names of the inputs that make a request impossible to underwrite."""
    checks = [
        ("credit_score", F.col("credit_score").isNull()),
        ("annual_income", F.coalesce(F.col("annual_income") == 0, F.lit(True))),
        ("existing_monthly_debt", F.col("existing_monthly_debt").isNull()),
        ("loan_amount_requested", F.col("loan_amount_requested").isNull()),
        ("vehicle_value", F.coalesce(F.col("vehicle_value") == 0, F.lit(True))),
        ("vehicle_year", F.col("vehicle_year").isNull()),
        ("term_months", F.coalesce(F.col("term_months") == 0, F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def decide(df: DataFrame, policy: LendingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Apply the decision rules to flagged, countered requests.

    First matching rule: NULL score (no decision, ``input_error``); score
    below the floor (hard decline); no tier; unusable inputs (no decision
    either, with ``input_error``); no flags (approve the request);
    only an LTV breach with a counter below the viable share (decline); only
    an LTV breach (conditional approval at the counter); otherwise decline
    with the flags as the reason.
    """
    score = F.col("credit_score")
    staged = df.withColumn("problems", input_problems(df))
    invalid = F.size("problems") > 0
    rule = (
        F.when(score.isNull(), F.lit("no_score"))
        .when(score < F.lit(policy.hard_decline_score), F.lit("hard"))
        .when(F.col("credit_tier").isNull(), F.lit("no_tier"))
        .when(invalid, F.lit("invalid"))
        .when(F.col("flag_count") == 0, F.lit("clean"))
        .when(F.col("only_ltv_breach") & ~F.col("viable"), F.lit("not_viable"))
        .when(F.col("only_ltv_breach"), F.lit("counter"))
        .otherwise(F.lit("breach"))
    )
    staged = staged.withColumn("rule", rule)
    r = F.col("rule")
    decision = (
        F.when(r.isin("no_score", "invalid"), F.lit(None).cast("string"))
        .when(r == "clean", F.lit(APPROVE))
        .when(r == "counter", F.lit(CONDITIONAL))
        .otherwise(F.lit(DECLINE))
    )
    reason = (
        F.when(
            r == "hard",
            F.concat(
                F.lit("Credit score "), score.cast("string"),
                F.lit(f" below minimum threshold of {policy.hard_decline_score}"),
            ),
        )
        .when(r == "no_tier", F.lit(UNCLASSIFIED_REASON))
        .when(r == "not_viable", F.lit(NOT_VIABLE_REASON))
        .when(r == "breach", F.array_join("flags", "; "))
    )
    input_error = F.when(
        r.isin("no_score", "invalid"),
        F.concat(F.lit("unusable input: "), F.array_join("problems", ", ")),
    )
    is_priced = r.isin("clean", "not_viable", "counter", "breach")
    approved_amount = (
        F.when(r == "clean", F.col("loan_amount_requested"))
        .when(r == "counter", F.col("counter_amount"))
    )
    monthly_payment = (
        F.when(r == "clean", round_exact_even("proposed_payment", 2))
        .when(r == "counter", F.col("counter_payment"))
    )
    return staged.withColumns(
        {
            "decision": decision,
            "decline_reason": reason,
            "input_error": input_error,
            "is_priced": is_priced,
            "rate_4dp": F.when(is_priced, round_exact_even("rate", 4)),
            "ltv_3dp": F.when(is_priced, round_exact_even("ltv", 3)),
            "back_end_dti_3dp": F.when(is_priced, round_exact_even("back_end_dti", 3)),
            "proposed_payment_2dp": F.when(is_priced, round_exact_even("proposed_payment", 2)),
            "max_loan_by_income_2dp": F.when(
                is_priced, round_exact_even("max_loan_by_income", 2)
            ),
            "approved_amount": approved_amount,
            "monthly_payment": monthly_payment,
            "counter_difference": F.when(r == "counter", F.col("difference")),
            "flags_text": F.array_join("flags", "; "),
        }
    )


def evaluate(
    requests: DataFrame,
    policy: LendingPolicy = DEFAULT_POLICY,
    as_of: dt.date | str | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Every intermediate column of underwriting for distinct requests.

    The wide working table that the decision record, the review and the
    memos are projected from.  Call it on raw ``credit_requests``; pass
    ``deduplicate=False`` when copies were already removed (as a stream
    does with its own state).
    """
    distinct = distinct_requests(requests) if deduplicate else requests
    df = priced(distinct, policy, as_of)
    return decide(counter_offers(policy_flags(df, policy), policy), policy)


DECISION_COLUMNS = [
    "request_id",
    "decision",
    "decline_reason",
    "input_error",
    "credit_tier",
    "rate",
    "ltv",
    "back_end_dti",
    "proposed_payment",
    "max_loan_by_income",
    "approved_amount",
    "monthly_payment",
    "counter_difference",
    "flags",
]


def decision_record(evaluated: DataFrame) -> DataFrame:
    """Project the flat decision record from :func:`evaluate`'s output."""
    return evaluated.select(
        "request_id",
        "decision",
        "decline_reason",
        "input_error",
        F.when(~F.col("rule").isin("no_score", "hard"), F.col("credit_tier")).alias(
            "credit_tier"
        ),
        F.col("rate_4dp").alias("rate"),
        F.col("ltv_3dp").alias("ltv"),
        F.col("back_end_dti_3dp").alias("back_end_dti"),
        F.col("proposed_payment_2dp").alias("proposed_payment"),
        F.col("max_loan_by_income_2dp").alias("max_loan_by_income"),
        "approved_amount",
        "monthly_payment",
        "counter_difference",
        F.col("flags_text").alias("flags"),
    )


def underwrite(
    requests: DataFrame,
    policy: LendingPolicy = DEFAULT_POLICY,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """One decision record per distinct request (see ``DECISION_COLUMNS``)."""
    return decision_record(evaluate(requests, policy, as_of))
