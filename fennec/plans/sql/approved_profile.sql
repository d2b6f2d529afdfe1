-- Means over approved applications.
select round(cast(cast(cast(avg(credit_score) as double) as varchar) as decimal(38,18)), 0)::double as avg_credit_score,
  round(cast(cast(cast((cast(sum(cast(annual_income as decimal(28,6))) as double) / nullif(count(annual_income), 0)) as double) as varchar) as decimal(38,18)), 0)::double as avg_annual_income,
  round(cast(cast(cast((cast(sum(cast(loan_amount as decimal(28,6))) as double) / nullif(count(loan_amount), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_loan_amount,
  round(cast(cast(cast((cast(sum(cast(ltv_ratio as decimal(28,6))) as double) / nullif(count(ltv_ratio), 0)) as double) as varchar) as decimal(38,18)), 3)::double as avg_ltv,
  round(cast(cast(cast((cast(sum(cast(dti_ratio as decimal(28,6))) as double) / nullif(count(dti_ratio), 0)) as double) as varchar) as decimal(38,18)), 3)::double as avg_dti,
  round(cast(cast(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_interest_rate
from auto_applications where decision = 'Approved'
