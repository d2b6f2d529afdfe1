-- Defaults of funded loans on the fixed list of five tiers.
select t.credit_tier, s.funded_loans, s.defaults, s.default_rate_pct
from (values ('Super Prime', 0), ('Prime', 1), ('Near Prime', 2), ('Subprime', 3), ('Deep Subprime', 4)) t(credit_tier, tier_order)
left join (
  select credit_tier, count(*)::bigint as funded_loans, count(*) filter (where status = 'Default')::bigint as defaults,
    (round_even(cast((count(*) filter (where status = 'Default')) * 1.0::double / count(*) * 100.0::double as double) * 100.0, 0) / 100.0) as default_rate_pct
  from loan_performance l join auto_applications a using (application_id) group by credit_tier) s using (credit_tier)
order by t.tier_order
