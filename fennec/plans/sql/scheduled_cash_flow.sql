-- Scheduled payments of funded loans per month, by the annuity formula.
with due as (
  select date_trunc('month', funded_date) + to_months(k::int) as m, loan_amount as p, interest_rate / 1200 as i, term_months as n, k
  from (select *, unnest(range(1, term_months + 1)) as k from loan_performance join auto_applications using (application_id)
    where interest_rate >= 0 and term_months >= 1 and funded_date is not null) s
),
parts as (
  select m, case when i = 0 then p / n else p * i / (1 - pow(1 + i, -n)) end as payment,
    case when i = 0 then 0 else i * p * (pow(1 + i, n) - pow(1 + i, k - 1)) / (pow(1 + i, n) - 1) end as interest
  from due
)
select strftime(m, '%Y-%m') as month, count(*)::bigint as payments, sum(payment) as scheduled_payment, sum(interest) as interest, sum(payment - interest) as principal
from parts group by m
