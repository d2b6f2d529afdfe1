-- order line checks over the loaded orders.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
)
select order_id, problems from (
  select order_id, list_filter([
    case when order_date is null then 'order_date' end,
    case when days_to_ship < 0 then 'days_to_ship' end,
    case when ship_date is not null and days_to_ship is not null and order_date is not null
      and ship_date <> order_date + days_to_ship then 'ship_date' end,
    case when abs(revenue - item_price * order_qty) > 0.005 then 'revenue' end,
    case when abs(net_revenue - (item_price - item_cost) * order_qty) > 0.005 then 'net_revenue' end,
    case when item_price > 0 and margin_pct is null then 'margin_pct' end], lambda x: x is not null) as problems
  from loaded) t
where len(problems) > 0
