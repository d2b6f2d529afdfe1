-- Defaults of funded loans per left-closed LTV bucket.
select ltv_bucket, count(*)::bigint as loans, sum(case when status = 'Default' then 1 else 0 end)::bigint as defaults,
  round(cast(cast(cast(avg(case when status = 'Default' then 1.0::double else 0.0::double end) * 100.0::double as double) as varchar) as decimal(38,18)), 1)::double as default_rate_pct
from (select *, case when ltv_ratio < 0.80::double then 'Under 80%' when ltv_ratio < 0.90::double then '80-89%'
    when ltv_ratio < 1.00::double then '90-99%' when ltv_ratio < 1.10::double then '100-109%' else '110%+' end as ltv_bucket
  from loan_performance l join auto_applications a using (application_id)) b
group by ltv_bucket order by min(ltv_ratio) nulls last
