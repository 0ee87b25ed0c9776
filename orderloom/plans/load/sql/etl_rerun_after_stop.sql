-- uses: dim_customers, facts
SELECT 'dim_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
    NULL::DOUBLE AS usd_total
FROM dim_customers
UNION ALL
SELECT 'fct_orders', count(*), count(DISTINCT order_id), coalesce(sum(usd), 0)::DOUBLE FROM facts
