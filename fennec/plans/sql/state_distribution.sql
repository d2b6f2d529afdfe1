-- Applications, approvals, mean score and funded amount per state.
select state, count(*)::bigint as total_apps, sum(case when decision = 'Approved' then 1 else 0 end)::bigint as approved,
  round(cast(cast(cast(avg(credit_score) as double) as varchar) as decimal(38,18)), 0)::double as avg_score,
  round(cast(cast(cast(cast(sum(cast(case when decision = 'Approved' then loan_amount else 0.0::double end as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_funded
from auto_applications group by state order by total_funded desc
