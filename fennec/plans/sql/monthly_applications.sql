-- Month x decision application counts, zero-filled.
with r as (
  select strftime(application_date, '%Y-%m') as month, decision from auto_applications
  where decision is not null and application_date is not null),
grid as (select m.month, d.decision from (select distinct month from r) m cross join (select distinct decision from r) d)
select g.month, g.decision, count(r.month)::bigint as applications
from grid g left join r on r.month = g.month and r.decision = g.decision
group by g.month, g.decision order by g.month, g.decision
