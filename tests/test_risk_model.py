"""The default model learns a planted signal and scores every loan.

The loans are made up for the test: default odds fall with the score.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from fennec.plans.risk_model import model_frame, score_loans, train_default_model


def test_held_out_accuracy_on_planted_signal(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        score = rng.randint(450, 850)
        ltv = round(rng.uniform(0.6, 1.4), 3)
        p = 1 / (1 + math.exp((score - 560) / 25 - (ltv - 1.0) * 3))
        status = "Default" if rng.random() < p else "Current"
        rows.append((i, i, dt.date(2024, 1, 1), status, score, "Prime", ltv, 0.3, 9.5, 60, 20000.0, 60000.0))
    df = spark.createDataFrame(
        rows,
        "loan_id long, application_id long, funded_date date, status string, credit_score int, "
        "credit_tier string, ltv_ratio double, dti_ratio double, interest_rate double, term_months int, "
        "loan_amount double, annual_income double",
    )
    frame = model_frame(df)
    fitted = train_default_model(frame)
    assert fitted.held_out_auc is not None and fitted.held_out_auc > 0.85
    scored = score_loans(fitted.model, frame)
    assert scored.count() == df.count()
    bounds = scored.agg(F.min("default_probability"), F.max("default_probability")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
