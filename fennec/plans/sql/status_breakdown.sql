-- Loans, exposure, mean balance and share per status (NULL a group).
select status, count(*)::bigint as loan_count,
  round(cast(cast(cast(cast(sum(cast(remaining_balance as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_exposure,
  round(cast(cast(cast((cast(sum(cast(remaining_balance as decimal(28,6))) as double) / nullif(count(remaining_balance), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_balance,
  round(cast(cast(cast(count(*) * 100.0::double / (select count(*) from loan_performance) as double) as varchar) as decimal(38,18)), 1)::double as pct_of_portfolio
from loan_performance group by status order by loan_count desc
