-- One row: applications, approvals, declines and approval rate.
select count(*)::bigint as total_applications,
  sum(case when decision = 'Approved' then 1 else 0 end)::bigint as approved,
  sum(case when decision = 'Declined' then 1 else 0 end)::bigint as declined,
  round(cast(cast(cast(avg(case when decision = 'Approved' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as approval_rate_pct
from auto_applications
