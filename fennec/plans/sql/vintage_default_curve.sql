-- Cumulative default rate by funding month and months on book.
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
cohorts as (select date_trunc('month', funded_date) as c, count(*)::bigint as cohort_loans from funding group by 1),
latest as (select max(date_trunc('month', as_of_date)) as t from clean),
grid as (select c, cohort_loans, unnest(range(0, date_diff('month', c, t) + 1))::int as months_on_book from cohorts, latest where c <= t),
defaulted as (select date_trunc('month', funded_date) as c, loan_id, min(months_on_book) as first_month from clean where status = 'Default' group by 1, 2)
select strftime(g.c, '%Y-%m') as cohort, months_on_book, cohort_loans, count(loan_id)::bigint as defaults_to_date,
  100.0::double * count(loan_id) / cohort_loans as default_rate_pct
from grid g left join defaulted d on g.c = d.c and d.first_month <= g.months_on_book
group by g.c, months_on_book, cohort_loans
