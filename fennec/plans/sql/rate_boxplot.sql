-- Box-plot statistics of approved rates per named tier.
with v as (
  select credit_tier, interest_rate as r from auto_applications
  where decision = 'Approved' and interest_rate is not null
    and credit_tier in ('Super Prime', 'Prime', 'Near Prime', 'Subprime', 'Deep Subprime')),
q as (
  select credit_tier, count(*)::bigint as n, quantile_cont(r, 0.25) as q1, quantile_cont(r, 0.5) as median,
    quantile_cont(r, 0.75) as q3
  from v group by credit_tier)
select q.credit_tier, q.n, q.q1, q.median, q.q3,
  min(v.r) filter (where v.r >= q.q1 - 1.5 * (q.q3 - q.q1)) as whisker_lo,
  max(v.r) filter (where v.r <= q.q3 + 1.5 * (q.q3 - q.q1)) as whisker_hi,
  count(*) filter (where v.r < q.q1 - 1.5 * (q.q3 - q.q1) or v.r > q.q3 + 1.5 * (q.q3 - q.q1))::bigint as outlier_count
from q join v using (credit_tier) group by q.credit_tier, q.n, q.q1, q.median, q.q3
