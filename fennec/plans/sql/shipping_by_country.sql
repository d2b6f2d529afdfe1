-- shipping by country over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select country, round(cast(cast(cast(avg(days_to_ship) as double) as varchar) as decimal(38,18)), 1)::double as avg_days_to_ship, min(days_to_ship) as fastest,
  max(days_to_ship) as slowest from loaded group by country order by avg_days_to_ship nulls first
