-- Share of loans alive, defaulted and paid off by age (Kaplan-Meier with two ways to end).
with versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
first_end as (
  select loan_id, months_on_book as m, status from clean where status in ('Default', 'Charged Off', 'Paid Off')
  qualify row_number() over (partition by loan_id order by as_of_date) = 1
),
ends as (
  select loan_id, coalesce(any_value(e.m), max(months_on_book)) as m, any_value(e.status) as status
  from clean left join first_end e using (loan_id) group by loan_id
),
months as (select unnest(range(0, max(m) + 1))::int as m from ends),
monthly as (
  select months.m, count(*)::bigint as at_risk, count(*) filter (ends.m = months.m and status <> 'Paid Off')::bigint as defaults,
    count(*) filter (ends.m = months.m and status = 'Paid Off')::bigint as payoffs
  from months join ends on ends.m >= months.m group by months.m
),
alive as (select *, 100 * product(1 - (defaults + payoffs) / at_risk) over (order by m) as alive_pct from monthly),
before as (select *, lag(alive_pct, 1, 100) over (order by m) as b from alive)
select m as months_on_book, at_risk, defaults, payoffs, alive_pct,
  sum(b * defaults / at_risk) over (order by m) as default_pct, sum(b * payoffs / at_risk) over (order by m) as payoff_pct
from before
