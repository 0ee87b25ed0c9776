-- uses: dim_customers, facts
SELECT 'dim_customers' AS table_name, count(*) AS row_count, 'table' AS written_to FROM dim_customers
UNION ALL
SELECT 'fct_orders', count(*), if(count(order_id) = count(DISTINCT order_id), 'table', 'csv') FROM facts
