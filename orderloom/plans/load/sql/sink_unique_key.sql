-- uses: dim_customers, facts
WITH offered AS (
    SELECT 'dim_customers' AS load_name, customer_id AS id, count(*) AS copies FROM dim_customers GROUP BY id
    UNION ALL SELECT 'fct_orders', order_id, count(*) FROM facts GROUP BY order_id
    UNION ALL SELECT 'order_feed', order_id, count(*) FROM order_feed GROUP BY order_id
)
SELECT load_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    count(id) FILTER (copies > 1) AS repeated_keys,
    repeated_keys = 0 AS loaded
FROM (VALUES ('dim_customers'), ('fct_orders'), ('order_feed')) loads(load_name) LEFT JOIN offered USING (load_name)
GROUP BY load_name
