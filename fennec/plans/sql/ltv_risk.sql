-- Defaults of funded loans per right-closed LTV bucket.
select ltv_bucket, count(*)::bigint as loans, count(*) filter (where status = 'Default')::bigint as defaults,
  (round_even(cast((count(*) filter (where status = 'Default')) * 1.0::double / count(*) * 100.0::double as double) * 100.0, 0) / 100.0) as default_rate_pct
from (select *, case when ltv_ratio > 0.0::double and ltv_ratio <= 0.80::double then '<80%'
    when ltv_ratio > 0.80::double and ltv_ratio <= 0.90::double then '80-89%'
    when ltv_ratio > 0.90::double and ltv_ratio <= 1.00::double then '90-99%'
    when ltv_ratio > 1.00::double and ltv_ratio <= 1.10::double then '100-109%'
    when ltv_ratio > 1.10::double and ltv_ratio <= 99.0::double then '110%+' end as ltv_bucket
  from loan_performance l join auto_applications a using (application_id)) b
where ltv_bucket is not null group by ltv_bucket
