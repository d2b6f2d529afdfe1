-- One scorecard row per stored tier.
with app_side as (
  select credit_tier, count(*)::bigint as applications, sum(case when decision = 'Approved' then 1 else 0 end)::bigint as approved,
    round(cast(cast(cast(avg(case when decision = 'Approved' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as approval_rate_pct
  from auto_applications group by credit_tier),
loan_side as (
  select credit_tier, count(*)::bigint as funded_loans, sum(case when status = 'Default' then 1 else 0 end)::bigint as defaults,
    round(cast(cast(cast(avg(case when status = 'Default' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as default_rate_pct,
    round(cast(cast(cast(cast(sum(cast(monthly_payment as decimal(20,4)) * term_months - cast(loan_amount as decimal(20,4))) as double) as double) as varchar) as decimal(38,18)), 2)::double as projected_interest_income
  from loan_performance l join auto_applications a using (application_id) group by credit_tier)
select a.credit_tier, a.applications, a.approved, a.approval_rate_pct,
  coalesce(l.funded_loans, 0)::bigint as funded_loans, coalesce(l.defaults, 0)::bigint as defaults,
  l.default_rate_pct, l.projected_interest_income
from app_side a left join loan_side l on a.credit_tier is not distinct from l.credit_tier
