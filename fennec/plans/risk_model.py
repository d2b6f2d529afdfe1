"""Probability of default for funded loans, learned with Spark ML.

The model is a logistic regression on the application profile of each
funded loan (score, tier, LTV, DTI, rate, term, amount, income).  Training,
evaluation and scoring are distributed Spark ML jobs; nothing is collected.
Rows are split into training and held-out sets by a hash of ``loan_id``, so
the split is the same on every run and every partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.operators.ordered import running_total

NUMERIC_FEATURES = [
    "credit_score", "ltv_ratio", "dti_ratio", "interest_rate", "term_months", "log_loan_amount",
    "log_annual_income",
]


@dataclass
class RiskModel:
    model: PipelineModel
    held_out_auc: float | None


def model_frame(joined: DataFrame, held_out: Column | None = None, default_statuses: tuple[str, ...] = ("Default",)) -> DataFrame:
    """Features and label for every funded loan of ``A⋈L``.

    ``held_out`` marks the loans that training leaves out; by default a fifth,
    by a hash of the loan.
    """
    if held_out is None:
        held_out = F.abs(F.xxhash64("loan_id")) % 5 == 0
    return joined.select(
        "loan_id",
        "application_id",
        F.col("credit_score").cast("double").alias("credit_score"),
        F.col("ltv_ratio").cast("double").alias("ltv_ratio"),
        F.col("dti_ratio").cast("double").alias("dti_ratio"),
        F.col("interest_rate").cast("double").alias("interest_rate"),
        F.col("term_months").cast("double").alias("term_months"),
        F.log1p(F.greatest(F.col("loan_amount"), F.lit(0.0))).alias("log_loan_amount"),
        F.log1p(F.greatest(F.col("annual_income"), F.lit(0.0))).alias("log_annual_income"),
        F.coalesce(F.col("credit_tier"), F.lit("(none)")).alias("tier_key"),
        F.when(F.col("status").isin(*default_statuses), F.lit(1.0)).otherwise(F.lit(0.0)).alias(
            "label"
        ),
        held_out.alias("held_out"),
    )


def _stages(reg_param: float) -> list:
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    return [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="tier_key", outputCol="tier_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["tier_index"], outputCols=["tier_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["tier_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ]


def train_default_model(frame: DataFrame, reg_param: float = 0.01) -> RiskModel:
    """Fit on the training rows and report the held-out ROC AUC."""
    train = frame.where(~F.col("held_out"))
    model = Pipeline(stages=_stages(reg_param)).fit(train)
    held = frame.where(F.col("held_out"))
    scored = model.transform(held)
    auc = None
    if not scored.isEmpty():
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
            scored
        )
    return RiskModel(model=model, held_out_auc=auc)


def score_loans(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """``loan_id, application_id, default_probability, held_out, defaulted`` per loan."""
    return model.transform(frame).select(
        "loan_id",
        "application_id",
        vector_to_array("probability")[1].alias("default_probability"),
        "held_out",
        F.col("label").cast("boolean").alias("defaulted"),
    )


def risk_deciles(scored: DataFrame) -> DataFrame:
    """Loans, predicted and observed defaults per tenth of the scored loans, the riskiest first.

    ``scored`` needs a unique ``row`` besides the columns of :func:`score_loans`.
    Sizes differ by one at most.  The places come from a range-partitioned sort.
    """
    ordered = scored.select((-F.col("default_probability")).alias("_safety"), "row", "default_probability", "defaulted", F.lit(1.0).alias("_one"))
    placed = running_total(ordered, ["_safety", "row"], "_one", "_place", 0)
    total = scored.agg(F.count(F.lit(1))).scalar()
    small, more = F.floor(F.col("_total") / 10), F.col("_total") % 10
    in_larger = F.ceil(F.col("_place") / (small + 1))
    decile = F.when(F.col("_place") <= more * (small + 1), in_larger).otherwise(more + F.ceil((F.col("_place") - more * (small + 1)) / small))
    return placed.withColumn("_total", total).groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("default_probability").alias("predicted_defaults"),
        F.count_if("defaulted").alias("defaults"),
    )
