-- Approvals and mean rate per credit-score bucket.
select score_bucket, count(*)::bigint as total, sum(case when decision = 'Approved' then 1 else 0 end)::bigint as approved,
  round(cast(cast(cast(avg(case when decision = 'Approved' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as approval_pct,
  round(cast(cast(cast((cast(sum(cast(interest_rate as decimal(28,6))) as double) / nullif(count(interest_rate), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_rate
from (select *, case when credit_score >= 750 then '750-850 (Super Prime)' when credit_score >= 680 then '680-749 (Prime)'
    when credit_score >= 620 then '620-679 (Near Prime)' when credit_score >= 550 then '550-619 (Subprime)'
    else '400-549 (Deep Subprime)' end as score_bucket,
    case when credit_score >= 750 then 750 when credit_score >= 680 then 680 when credit_score >= 620 then 620
    when credit_score >= 550 then 550 else 0 end as low
  from auto_applications) b
group by score_bucket, low order by low desc
