-- running revenue over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select order_date, order_id, revenue,
  round(cast(cast(cast(cast(sum(cast(revenue as decimal(28,6))) over (order by order_date nulls first, order_id) as double) as double) as varchar) as decimal(38,18)), 2)::double as running_total_revenue
from loaded order by order_date nulls first, order_id
