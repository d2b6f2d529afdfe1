-- Applications with LTV above 1.10 and DTI above 0.40.
select application_id, credit_tier, credit_score, round(cast(cast(cast(ltv_ratio as double) as varchar) as decimal(38,18)), 3)::double as ltv, round(cast(cast(cast(dti_ratio as double) as varchar) as decimal(38,18)), 3)::double as dti,
  loan_amount, decision
from auto_applications where ltv_ratio > 1.10::double and dti_ratio > 0.40::double
order by ltv_ratio desc
