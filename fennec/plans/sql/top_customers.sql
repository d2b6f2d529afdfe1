-- top customers over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select customer_name, country, orders, total_units, round(cast(cast(cast(rev as double) as varchar) as decimal(38,18)), 2)::double as total_revenue
from (select customer_name, country, count(*)::bigint as orders, sum(order_qty)::bigint as total_units, cast(sum(cast(revenue as decimal(28,6))) as double) as rev
  from loaded group by customer_name, country) g
order by rev desc, customer_name, country limit 10
