"""The lending policy as frozen configuration.

The policy is data, not code: every underwriting job turns it into literal
Column expressions, so Catalyst folds the constants and the whole decision
compiles into one generated projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    name: str
    min_score: int
    max_score: int
    premium: float
    max_dti: float
    max_ltv: float


# Credit tiers: name, inclusive score band, rate premium, DTI limit, LTV limit.
DEFAULT_TIERS: tuple[Tier, ...] = (
    Tier("Super Prime", 720, 850, 0.0, 0.50, 1.20),
    Tier("Prime", 680, 719, 0.02, 0.48, 1.20),
    Tier("Near Prime", 620, 679, 0.06, 0.43, 1.15),
    Tier("Subprime", 550, 619, 0.12, 0.38, 1.10),
    Tier("Deep Subprime", 300, 549, 0.19, 0.33, 1.05),
)


@dataclass(frozen=True)
class LendingPolicy:
    tiers: tuple[Tier, ...] = DEFAULT_TIERS
    base_rate: float = 0.055
    # Largest car payment as a share of gross monthly income.
    income_ratio_max: float = 0.15
    hard_decline_score: int = 500
    default_term: int = 60
    # Term premiums by term in months; any other term pays other_term_premium.
    term_premiums: tuple[tuple[int, float], ...] = (
        (36, 0.0),
        (48, 0.0025),
        (60, 0.005),
        (72, 0.0075),
        (84, 0.01),
    )
    other_term_premium: float = 0.01
    # LTV premiums: (upper bound inclusive, premium); above the last bound pays ltv_premium_above.
    ltv_premiums: tuple[tuple[float, float], ...] = ((1.00, 0.0), (1.10, 0.005), (1.20, 0.0075))
    ltv_premium_above: float = 0.015
    # Vehicle-age premiums: (age in years inclusive, premium).
    age_premiums: tuple[tuple[int, float], ...] = ((2, 0.0), (4, 0.005), (6, 0.01), (8, 0.015))
    age_premium_above: float = 0.025
    # A counter offer is viable at no less than this share of the request.
    counter_min_share: float = 0.80
    # Manual-review thresholds.
    review: "ReviewPolicy" = field(default_factory=lambda: ReviewPolicy())

    @property
    def tier_names(self) -> list[str]:
        return [t.name for t in self.tiers]

    def tier_field(self, score: Column, attr: str) -> Column:
        """One attribute of the tier whose inclusive band holds ``score``."""
        expr = None
        for t in self.tiers:
            cond = score.between(t.min_score, t.max_score)
            value = F.lit(getattr(t, attr))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr

    def term_premium(self, term: Column) -> Column:
        expr = None
        for months, premium in self.term_premiums:
            cond = term == F.lit(months)
            expr = F.when(cond, F.lit(premium)) if expr is None else expr.when(cond, F.lit(premium))
        return expr.when(term.isNotNull(), F.lit(self.other_term_premium))

    def ltv_premium(self, ltv: Column) -> Column:
        expr = None
        for bound, premium in self.ltv_premiums:
            cond = ltv <= F.lit(bound)
            expr = F.when(cond, F.lit(premium)) if expr is None else expr.when(cond, F.lit(premium))
        return expr.when(ltv.isNotNull(), F.lit(self.ltv_premium_above))

    def age_premium(self, age: Column) -> Column:
        expr = None
        for bound, premium in self.age_premiums:
            cond = age <= F.lit(bound)
            expr = F.when(cond, F.lit(premium)) if expr is None else expr.when(cond, F.lit(premium))
        return expr.when(age.isNotNull(), F.lit(self.age_premium_above))


@dataclass(frozen=True)
class ReviewPolicy:
    strong_score: int = 600
    stable_months: int = 24
    adequate_months: int = 12
    savings_share: float = 0.20
    strong_co_applicant: int = 680
    manageable_ltv: float = 1.10
    low_score: int = 570
    elevated_dti: float = 0.50
    borderline_dti: float = 0.43
    new_job_months: int = 6
    high_ltv: float = 1.20
    concern_weight: float = 1.5
    override_floor: int = 540
    approve_scorecard: float = 2.0
    counter_scorecard: float = 0.0


DEFAULT_POLICY = LendingPolicy()
