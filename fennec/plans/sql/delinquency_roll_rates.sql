-- Moves between delinquency stages from one month to the next.
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
stages as (
  select loan_id, date_trunc('month', as_of_date) as m, as_of_date,
    case when status in ('Paid Off', 'Charged Off', 'Default') then status when days_past_due is null then 'Unknown'
      when days_past_due < 1 then 'Current' when days_past_due < 30 then '1-29' when days_past_due < 60 then '30-59'
      when days_past_due < 90 then '60-89' else '90+' end as stage
  from clean
),
monthly as (select * from stages qualify row_number() over (partition by loan_id, m order by as_of_date desc) = 1)
select strftime(a.m, '%Y-%m') as month, a.stage as from_stage, b.stage as to_stage, count(*)::bigint as loans,
  (100.0::double * count(*) / sum(count(*)) over (partition by a.m, a.stage))::double as share_pct
from monthly a join monthly b on a.loan_id = b.loan_id and b.m = a.m + interval 1 month
group by a.m, a.stage, b.stage
