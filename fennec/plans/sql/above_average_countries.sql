-- above average countries over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select country, round(cast(cast(cast(total as double) as varchar) as decimal(38,18)), 2)::double as total_revenue
from (select country, cast(sum(cast(revenue as decimal(28,6))) as double) as total from loaded group by country) t
where total > (select avg(total) from (select country, cast(sum(cast(revenue as decimal(28,6))) as double) as total from loaded group by country) u)
order by total_revenue desc
