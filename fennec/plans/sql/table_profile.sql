-- Row count of each source table.
select 'credit_requests' as table_name, count(*)::bigint as row_count from credit_requests
union all select 'auto_applications', count(*) from auto_applications
union all select 'loan_performance', count(*) from loan_performance
union all select 'bike_orders', count(*) from bike_orders
