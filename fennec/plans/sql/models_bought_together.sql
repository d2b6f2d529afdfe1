-- Pairs of models in one order, against chance.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
),
lines as (select distinct case when contains(order_id, '-') then regexp_extract(order_id, '^.*-', 0, 's') else order_id end as o, model from loaded),
models as (select model, count(*)::bigint as n from lines where model is not null group by model)
select a.model as model_a, b.model as model_b, count(*)::bigint as orders_together, x.n as orders_a, y.n as orders_b,
  count(*)::double * (select count(distinct o) from lines) / (x.n::double * y.n) as lift
from lines a join lines b on a.o = b.o and a.model < b.model join models x on x.model = a.model join models y on y.model = b.model
group by a.model, b.model, x.n, y.n
