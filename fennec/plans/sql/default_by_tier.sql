-- Defaults of funded loans per stored tier.
select credit_tier, count(*)::bigint as funded_loans,
  sum(case when status = 'Default' then 1 else 0 end)::bigint as defaults,
  round(cast(cast(cast(avg(case when status = 'Default' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as default_rate_pct,
  round(cast(cast(cast(avg(credit_score) as double) as varchar) as decimal(38,18)), 0)::double as avg_score,
  round(cast(cast(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_rate
from loan_performance l join auto_applications a using (application_id) group by credit_tier order by avg(credit_score) desc
