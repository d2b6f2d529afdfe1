-- distinct countries over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select distinct country from loaded order by country nulls first
