-- Median and 90th percentile of days to ship per country and month.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select country, strftime(order_date, '%Y-%m') as month, count(days_to_ship)::bigint as shipped_lines,
  quantile_cont(days_to_ship::double, 0.5) as median_days, quantile_cont(days_to_ship::double, 0.9) as p90_days
from loaded group by 1, 2
