-- Status reports of known loans without conflicting versions, from the funding month on.
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
)
select * from clean
