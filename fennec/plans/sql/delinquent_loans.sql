-- Funded loans 30+ days late or in default.
select loan_id, status, days_past_due, remaining_balance, credit_tier, credit_score, loan_amount,
  round(cast(cast(cast(ltv_ratio as double) as varchar) as decimal(38,18)), 3)::double as ltv, round(cast(cast(cast(dti_ratio as double) as varchar) as decimal(38,18)), 3)::double as dti, state
from loan_performance l join auto_applications a using (application_id) where days_past_due >= 30 or status = 'Default' order by days_past_due desc
