-- Per-tier statistics on the fixed list of five tiers.
select t.credit_tier, s.total, s.approved, s.approval_pct, s.avg_score, s.avg_rate
from (values ('Super Prime', 0), ('Prime', 1), ('Near Prime', 2), ('Subprime', 3), ('Deep Subprime', 4)) t(credit_tier, tier_order)
left join (
  select credit_tier, count(*)::bigint as total, count(*) filter (where decision = 'Approved')::bigint as approved,
    (round_even(cast(avg(case when decision = 'Approved' then 1.0::double else 0.0::double end) * 100.0::double as double) * 100.0, 0) / 100.0) as approval_pct,
    (round_even(cast(avg(credit_score) as double) * 100.0, 0) / 100.0) as avg_score,
    (round_even(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) * 100.0, 0) / 100.0) as avg_rate
  from auto_applications group by credit_tier) s using (credit_tier)
order by t.tier_order
