-- order vs country average over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select order_id, customer_name, country, revenue, round(cast(cast(cast(m as double) as varchar) as decimal(38,18)), 2)::double as country_avg_revenue,
  round(cast(cast(cast(revenue - m as double) as varchar) as decimal(38,18)), 2)::double as diff_from_country_avg
from (select *, cast(sum(cast(revenue as decimal(28,6))) over (partition by country) as double)
    / count(revenue) over (partition by country) as m from loaded) t
order by country nulls first, diff_from_country_avg desc
