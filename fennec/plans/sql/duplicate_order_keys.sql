-- order_ids with two or more raw rows: copies and distinct versions.
with copies as (select order_id, count(*)::bigint as copies from bike_orders group by order_id having count(*) > 1),
versions as (select order_id, count(*)::bigint as versions from (select distinct * from bike_orders) d group by order_id)
select c.order_id, c.copies, v.versions from copies c join versions v using (order_id)
