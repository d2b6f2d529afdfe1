"""Loan-portfolio jobs over ``auto_applications`` and ``loan_performance``.

Each job takes ``(spark, base_dir)`` with ``base_dir`` the folder holding
the tables, reads them with their declared schemas and returns the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators.dealing import tasks_for
from fennec.plans import loan_outcomes, loan_timeline, risk_model
from fennec.plans import portfolio as P
from fennec.plans import servicing as V
from fennec.plans.curation import portfolio_load as _portfolio_load
from fennec.plans.curation import write_portfolio_load
from fennec.session import run_dir
from fennec.sources.io import load, load_table, table_path, table_profile as _table_profile, write_report
from fennec.sources.schemas import LOAN_STATUS_HISTORY, SCHEMAS


def _apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "auto_applications")


def _loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "loan_performance")


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.funded(_apps(spark, base_dir), _loans(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_profile({name: load(spark, base_dir, name) for name in SCHEMAS})


def portfolio_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the funded-loan table, orphan-loan quarantine and key reports."""
    root = run_dir(spark, "portfolio_load", base_dir)
    write_portfolio_load(_portfolio_load(_apps(spark, base_dir), _loans(spark, base_dir)), root)
    return spark.read.parquet(f"{root}/funded_loans")


def approval_overview(spark, base_dir):
    return P.approval_overview(_apps(spark, base_dir))


def approved_profile(spark, base_dir):
    return P.approved_profile(_apps(spark, base_dir))


def approval_by_tier(spark, base_dir):
    return P.approval_by_tier(_apps(spark, base_dir))


def tier_risk_exposure(spark, base_dir):
    return P.tier_risk_exposure(_apps(spark, base_dir))


def high_risk_applications(spark, base_dir):
    return P.high_risk_applications(_apps(spark, base_dir))


def default_by_tier(spark, base_dir):
    return P.default_by_tier(_joined(spark, base_dir))


def default_by_ltv(spark, base_dir):
    return P.default_by_ltv(_joined(spark, base_dir))


def status_breakdown(spark, base_dir):
    return P.status_breakdown(_loans(spark, base_dir))


def delinquent_loans(spark, base_dir):
    return P.delinquent_loans(_joined(spark, base_dir))


def projected_interest(spark, base_dir):
    return P.projected_interest(_joined(spark, base_dir))


def state_distribution(spark, base_dir):
    return P.state_distribution(_apps(spark, base_dir))


def loan_rank_in_tier(spark, base_dir):
    return P.loan_rank_in_tier(_apps(spark, base_dir))


def running_funded_total(spark, base_dir):
    return P.running_funded_total(_joined(spark, base_dir))


def above_average_ltv(spark, base_dir):
    return P.above_average_ltv(_apps(spark, base_dir), _joined(spark, base_dir))


def score_bucket_approval(spark, base_dir):
    return P.score_bucket_approval(_apps(spark, base_dir))


def tier_portfolio_summary(spark, base_dir):
    return P.tier_portfolio_summary(_apps(spark, base_dir), _loans(spark, base_dir))


def tier_label_audit(spark, base_dir):
    return P.tier_label_audit(_apps(spark, base_dir))


def approval_split(spark, base_dir):
    return P.approval_split(_apps(spark, base_dir))


def tier_stats(spark, base_dir):
    return P.tier_stats(_apps(spark, base_dir))


def rate_boxplot(spark, base_dir):
    return P.rate_boxplot(_apps(spark, base_dir))


def approx_rate_quartiles(spark, base_dir):
    return P.approx_rate_quartiles(_apps(spark, base_dir))


def tier_default_stats(spark, base_dir):
    return P.tier_default_stats(_joined(spark, base_dir))


def status_summary(spark, base_dir):
    return P.status_summary(_loans(spark, base_dir))


def ltv_risk(spark, base_dir):
    return P.ltv_risk(_joined(spark, base_dir))


def monthly_applications(spark, base_dir):
    return P.monthly_applications(_apps(spark, base_dir))


def score_histogram(spark, base_dir):
    return P.score_histogram(_apps(spark, base_dir))


def funded_by_state(spark, base_dir):
    return P.funded_by_state(_apps(spark, base_dir))


def _fitted(spark: SparkSession, root: str, frame: DataFrame) -> tuple[risk_model.RiskModel, DataFrame]:
    """Write the features once, as fitting reads them many times, and the held-out area under the ROC curve beside them."""
    write_report(frame, f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    fitted = risk_model.train_default_model(features)
    write_report(spark.createDataFrame([(fitted.held_out_auc,)], "area_under_roc double"), f"{root}/ranking_quality")
    return fitted, features


def default_risk_model(spark, base_dir):
    """Train the default model on funded loans and score every one of them."""
    fitted, features = _fitted(spark, run_dir(spark, "default_risk_model", base_dir), risk_model.model_frame(_joined(spark, base_dir)))
    return risk_model.score_loans(fitted.model, features)


def default_model_validation(spark, base_dir, split_date: str = "2024-01-01"):
    """Learn from loans funded before ``split_date`` and compare predicted with observed defaults of the newer ones.

    The table ``ranking_quality`` beside the scores tells how well they rank the newer loans.
    """
    root = run_dir(spark, "default_model_validation", base_dir)
    newer = F.col("funded_date") >= F.lit(split_date).cast("date")
    fitted, features = _fitted(spark, root, risk_model.model_frame(_joined(spark, base_dir).where(newer.isNotNull()), newer))
    scored = risk_model.score_loans(fitted.model, features.where("held_out")).withColumn("row", F.monotonically_increasing_id())
    write_report(scored, f"{root}/scores")
    return risk_model.risk_deciles(spark.read.parquet(f"{root}/scores"))


def tier_migration(spark, base_dir):
    return P.tier_migration(_apps(spark, base_dir))


def scheduled_cash_flow(spark, base_dir):
    """Payments due per month; loans without a schedule are written to ``unscheduled_loans``."""
    joined = _joined(spark, base_dir)
    write_report(V.unscheduled_loans(joined), f"{run_dir(spark, 'scheduled_cash_flow', base_dir)}/unscheduled_loans")
    return V.scheduled_cash_flow(joined)


def _reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, table_path(base_dir, "loan_status_history"), "loan_status_history", schema=LOAN_STATUS_HISTORY)


def _checked_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.checked_history(_reports(spark, base_dir), _loans(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean status history, computed when a report reads it."""
    return V.clean_history(_checked_history(spark, base_dir))


def servicing_history_load(spark, base_dir):
    """Write the clean status history, and rejected reports with the reason."""
    root = run_dir(spark, "servicing_history", base_dir)
    write_report(_checked_history(spark, base_dir), f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    write_report(V.clean_history(checked), f"{root}/history")
    write_report(checked.where("reason is not null"), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/history")


def delinquency_roll_rates(spark, base_dir):
    return V.delinquency_roll_rates(_history(spark, base_dir))


def vintage_default_curve(spark, base_dir):
    return V.vintage_default_curve(_loans(spark, base_dir), _history(spark, base_dir))


def loan_survival(spark, base_dir):
    return loan_outcomes.loan_survival(_history(spark, base_dir))


def lifetime_loss_forecast(spark, base_dir):
    """Expected losses by present stage; loans that can't have a forecast are written to ``loans_without_forecast``."""
    root, joined = run_dir(spark, "lifetime_loss_forecast", base_dir), _joined(spark, base_dir)
    write_report(_history(spark, base_dir), f"{root}/history")  # read four times
    clean = spark.read.parquet(f"{root}/history")
    clean = clean.repartition(tasks_for(clean), "loan_id")  # a task that reads small files may get very many reports
    write_report(loan_outcomes.loans_without_forecast(_loans(spark, base_dir), joined, clean), f"{root}/loans_without_forecast")
    return loan_outcomes.lifetime_loss_forecast(joined, clean)


def loan_yield(spark, base_dir):
    return loan_outcomes.loan_yield(_joined(spark, base_dir), _history(spark, base_dir))


def delinquency_spells(spark, base_dir):
    return loan_timeline.delinquency_spells(_history(spark, base_dir))


def status_when_due(spark, base_dir):
    tasks = tasks_for(_reports(spark, base_dir))
    return loan_timeline.status_when_due(_joined(spark, base_dir), _history(spark, base_dir), tasks)


# The fifteen result sets of the portfolio report script, in script order.
PORTFOLIO_REPORTS = {
    "approval_overview": lambda a, l, j: P.approval_overview(a),
    "approved_profile": lambda a, l, j: P.approved_profile(a),
    "approval_by_tier": lambda a, l, j: P.approval_by_tier(a),
    "tier_risk_exposure": lambda a, l, j: P.tier_risk_exposure(a),
    "high_risk_applications": lambda a, l, j: P.high_risk_applications(a),
    "default_by_tier": lambda a, l, j: P.default_by_tier(j),
    "default_by_ltv": lambda a, l, j: P.default_by_ltv(j),
    "status_breakdown": lambda a, l, j: P.status_breakdown(l),
    "delinquent_loans": lambda a, l, j: P.delinquent_loans(j),
    "projected_interest": lambda a, l, j: P.projected_interest(j),
    "state_distribution": lambda a, l, j: P.state_distribution(a),
    "loan_rank_in_tier": lambda a, l, j: P.loan_rank_in_tier(a),
    "running_funded_total": lambda a, l, j: P.running_funded_total(j),
    "above_average_ltv": lambda a, l, j: P.above_average_ltv(a, j),
    "score_bucket_approval": lambda a, l, j: P.score_bucket_approval(a),
}


def portfolio_report_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole portfolio report script and write each result set.

    The funded-loan join is written once and every join report reads it,
    so the join runs once.  Returns ``result_set, rows`` per written set.
    """
    root = run_dir(spark, "portfolio_reports", base_dir)
    apps, loans = _apps(spark, base_dir), _loans(spark, base_dir)
    write_report(P.funded(apps, loans), f"{root}/_funded")
    joined = spark.read.parquet(f"{root}/_funded")
    parts = []
    for name, build in PORTFOLIO_REPORTS.items():
        path = f"{root}/{name}"
        write_report(build(apps, loans, joined), path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("result_set"), "rows"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
