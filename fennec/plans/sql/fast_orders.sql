-- fast orders over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select order_id, customer_name, country, order_date, ship_date, days_to_ship
from loaded where days_to_ship <= 3 order by days_to_ship
