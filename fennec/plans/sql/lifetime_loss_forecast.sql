-- Balance and expected loss by present stage: a Markov chain with the observed moves between stages.
with recursive versions as (select distinct loan_id, as_of_date, status, days_past_due from loan_status_history),
funding as (select loan_id, min(funded_date) as funded_date from loan_performance group by loan_id),
clean as (
  select v.loan_id, as_of_date, status, days_past_due, funded_date,
    (date_diff('month', date_trunc('month', funded_date), date_trunc('month', as_of_date)))::int as months_on_book
  from (select *, count(*) over (partition by loan_id, as_of_date) as n from versions) v join funding f on v.loan_id = f.loan_id
  where n = 1 and coalesce(date_trunc('month', as_of_date) >= date_trunc('month', funded_date), true)
),
stages as (
  select loan_id, date_trunc('month', as_of_date) as m, as_of_date, months_on_book, case when status in ('Paid Off', 'Charged Off', 'Default') then status when days_past_due is null then 'Unknown'
      when days_past_due < 1 then 'Current' when days_past_due < 30 then '1-29' when days_past_due < 60 then '30-59'
      when days_past_due < 90 then '60-89' else '90+' end as stage
  from clean
),
monthly as (select * from stages qualify row_number() over (partition by loan_id, m order by as_of_date desc) = 1),
moved as (
  select a.stage as s, b.stage as e, count(*) / sum(count(*)) over (partition by a.stage) as p
  from monthly a join monthly b on a.loan_id = b.loan_id and b.m = a.m + interval 1 month
  where a.stage not in ('Default', 'Charged Off', 'Paid Off') group by a.stage, b.stage
),
steps as (
  select * from moved
  union all select distinct stage, stage, 1.0 from stages where stage not in (select s from moved)
),
lost as (
  select s, 0 as t, (s in ('Default', 'Charged Off'))::int::double as chance from (select distinct s from steps)
  union all
  select steps.s, t + 1, sum(p * chance) from steps join lost on e = lost.s where t < 200 group by steps.s, t
),
loans as (
  select stage, greatest(term_months - months_on_book, 1) as r, coalesce(remaining_balance, 0) as b
  from loan_performance join auto_applications using (application_id)
  join (select * from monthly qualify row_number() over (partition by loan_id order by m desc) = 1) now using (loan_id)
),
shares as (select s, t as r, sum(chance) over (partition by s order by t) / t as share from lost where t > 0)
select stage, count(*)::bigint as loans, sum(b) as balance, sum(b * share) as expected_loss
from loans join shares on stage = s and loans.r = shares.r group by stage
