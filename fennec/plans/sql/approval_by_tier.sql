-- Approval counts and rates per stored credit tier (NULL tier a group).
select credit_tier, count(*)::bigint as total_apps,
  sum(case when decision = 'Approved' then 1 else 0 end)::bigint as approved,
  sum(case when decision = 'Declined' then 1 else 0 end)::bigint as declined,
  round(cast(cast(cast(avg(case when decision = 'Approved' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as approval_rate_pct,
  round(cast(cast(cast(avg(credit_score) as double) as varchar) as decimal(38,18)), 0)::double as avg_score,
  round(cast(cast(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_rate_pct
from auto_applications group by credit_tier order by avg_score desc
