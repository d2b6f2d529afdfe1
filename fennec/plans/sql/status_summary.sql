-- Count, balance and share per known status.
select status, count(*)::bigint as count,
  (round_even(cast(coalesce(cast(sum(cast(remaining_balance as decimal(28,6))) as double), 0.0::double) as double) * 100.0, 0) / 100.0) as total_balance,
  (round_even(cast(count(*) * 1.0::double / (select count(*) from loan_performance where status is not null) * 100.0::double as double) * 100.0, 0) / 100.0) as pct
from loan_performance where status is not null group by status order by count desc
