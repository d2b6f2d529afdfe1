-- The latest report of a loan on each scheduled payment date so far.
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
due as (
  select loan_id, k::int as payment_no, (funded_date + to_months(k::int))::date as due_date, monthly_payment as amount
  from (select *, unnest(range(1, term_months + 1)) as k from loan_performance join auto_applications using (application_id)) s
)
select d.loan_id, payment_no, due_date, amount, c.as_of_date, c.status, c.days_past_due
from due d asof left join clean c on d.loan_id = c.loan_id and d.due_date >= c.as_of_date
where due_date <= (select max(as_of_date) from clean)
