-- Total, approved and not-approved counts with shares.
select total, approved, total - approved as declined,
  cast(format('{:.1f}', cast(approved * 1.0::double / nullif(total, 0) * 100.0::double as double)) as double) as approved_pct,
  cast(format('{:.1f}', cast((total - approved) * 1.0::double / nullif(total, 0) * 100.0::double as double)) as double) as declined_pct
from (select count(*)::bigint as total, count(*) filter (where decision = 'Approved')::bigint as approved
  from auto_applications) s
