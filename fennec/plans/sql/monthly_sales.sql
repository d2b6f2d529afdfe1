-- monthly sales over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select strftime(order_date, '%Y-%m') as year_month, count(*)::bigint as total_orders,
  sum(order_qty)::bigint as total_units, round(cast(cast(cast(cast(sum(cast(revenue as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_revenue, round(cast(cast(cast(cast(sum(cast(net_revenue as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_profit
from loaded group by year_month order by year_month nulls first
