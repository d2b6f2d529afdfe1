-- Longest runs of reports with one delinquency stage per loan.
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
staged as (
  select loan_id, as_of_date, case when status in ('Paid Off', 'Charged Off', 'Default') then status when days_past_due is null then 'Unknown'
      when days_past_due < 1 then 'Current' when days_past_due < 30 then '1-29' when days_past_due < 60 then '30-59'
      when days_past_due < 90 then '60-89' else '90+' end as stage
  from clean
),
numbered as (
  select *, row_number() over (partition by loan_id order by as_of_date) - row_number() over (partition by loan_id, stage order by as_of_date) as run
  from staged
),
spells as (
  select loan_id, stage, min(as_of_date) as start_date, max(as_of_date) as end_date, count(*)::bigint as reports
  from numbered group by loan_id, stage, run
)
select *, lead(stage) over (partition by loan_id order by start_date) as next_stage from spells
