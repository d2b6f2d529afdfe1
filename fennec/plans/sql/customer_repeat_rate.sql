-- Customers with orders in several months, and their share of revenue.
with distinct_lines as (select distinct * from bike_orders),
loaded as (
  select * from distinct_lines
  where order_id in (select order_id from distinct_lines group by order_id having count(*) = 1)
),
customers as (
  select customer_name, country, count(distinct date_trunc('month', order_date)) > 1 as again, coalesce(sum(revenue), 0) as revenue
  from loaded group by customer_name, country
)
select country, count(*)::bigint as customers, count_if(again)::bigint as repeat_customers, 100.0::double * count_if(again) / count(*) as repeat_rate_pct,
  case when sum(revenue) <> 0 then 100 * coalesce(sum(revenue) filter (again), 0) / sum(revenue) end as repeat_revenue_share_pct
from customers group by country
