-- Population stability index per characteristic and month against requests before July 2024.
with spread as (
  select * from (select submitted_at, credit_score::double as credit_score, annual_income, existing_monthly_debt, loan_amount_requested, vehicle_value
    from (select distinct * from credit_requests))
  unpivot include nulls (v for characteristic in (credit_score, annual_income, existing_monthly_debt, loan_amount_requested, vehicle_value))
),
rows as (select characteristic, v, case when epoch_us(submitted_at) >= epoch_us(timestamp '2024-07-01') then strftime(timezone('UTC', submitted_at), '%Y-%m') end as month from spread),
steps as (
  select characteristic, v, count(*) over (partition by characteristic order by v) as up_to, count(*) over (partition by characteristic) as n
  from rows where month is null and v is not null
),
cuts as (select characteristic, d, min(v) as cut from steps, range(1, 10) t(d) where up_to * 10 >= d * n group by characteristic, d),
bins as (
  select characteristic, month, case when v is null then 10 else (select count(*) from cuts c where c.characteristic = r.characteristic and c.cut < r.v) end as bin
  from rows r
),
counts as (select characteristic, month, bin, count(*) as n from bins group by all),
totals as (select characteristic, month, sum(n) as n from counts group by all),
shares as (
  select t.characteristic, t.month, t.n as requests,
    greatest(coalesce(a.n, 0) / t.n, 0.0001) as a, greatest(coalesce(b.n, 0) / o.n, 0.0001) as b
  from totals t cross join range(0, 11) k(bin) join totals o on o.characteristic = t.characteristic and o.month is null
  left join counts a on a.characteristic = t.characteristic and a.month = t.month and a.bin = k.bin
  left join counts b on b.characteristic = t.characteristic and b.month is null and b.bin = k.bin
  where t.month is not null
)
select characteristic, month, requests::bigint as requests, sum((a - b) * ln(a / b)) as psi from shares group by characteristic, month, requests
