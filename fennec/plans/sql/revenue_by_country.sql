-- revenue by country over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select country, count(*)::bigint as total_orders, sum(order_qty)::bigint as total_units,
  round(cast(cast(cast(cast(sum(cast(revenue as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_revenue, round(cast(cast(cast(cast(sum(cast(net_revenue as decimal(28,6))) as double) as double) as varchar) as decimal(38,18)), 2)::double as total_net_revenue,
  round(cast(cast(cast((cast(sum(cast(revenue as decimal(28,6))) as double) / nullif(count(revenue), 0)) as double) as varchar) as decimal(38,18)), 2)::double as avg_order_value,
  round(cast(cast(cast(cast(sum(cast(revenue as decimal(28,6))) as double) * 100.0::double / (select cast(sum(cast(revenue as decimal(28,6))) as double) from loaded) as double) as varchar) as decimal(38,18)), 2)::double as revenue_share_pct
from loaded group by country order by total_revenue desc
