-- margin overview over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select round(cast(cast(cast((cast(sum(cast(margin_pct as decimal(28,8))) as double) / nullif(count(margin_pct), 0)) * 100.0::double as double) as varchar) as decimal(38,18)), 2)::double as avg_margin_pct,
  round(cast(cast(cast(min(margin_pct) * 100.0::double as double) as varchar) as decimal(38,18)), 2)::double as min_margin_pct, round(cast(cast(cast(max(margin_pct) * 100.0::double as double) as varchar) as decimal(38,18)), 2)::double as max_margin_pct
from loaded
