-- LTV and DTI exposure of approved applications per stored tier.
select credit_tier,
  round(cast(cast(cast((cast(sum(cast(ltv_ratio as decimal(28,6))) as double) / nullif(count(ltv_ratio), 0)) as double) as varchar) as decimal(38,18)), 3)::double as avg_ltv, round(cast(cast(cast(max(ltv_ratio) as double) as varchar) as decimal(38,18)), 3)::double as max_ltv,
  round(cast(cast(cast((cast(sum(cast(dti_ratio as decimal(28,6))) as double) / nullif(count(dti_ratio), 0)) as double) as varchar) as decimal(38,18)), 3)::double as avg_dti, round(cast(cast(cast(max(dti_ratio) as double) as varchar) as decimal(38,18)), 3)::double as max_dti,
  count(*)::bigint as approved_loans
from auto_applications where decision = 'Approved'
group by credit_tier order by avg(credit_score) desc
