-- Projected lifetime interest income per stored tier.
select credit_tier, count(*)::bigint as loans,
  round(cast(cast(cast(cast(sum(cast(monthly_payment as decimal(20,4)) * term_months - cast(loan_amount as decimal(20,4))) as double) as double) as varchar) as decimal(38,18)), 2)::double as projected_interest_income,
  round(cast(cast(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_rate_pct
from loan_performance l join auto_applications a using (application_id) group by credit_tier order by avg(credit_score) desc
