WITH roles(role, required) AS (
    VALUES ('customers', ['customer_id', 'full_name', 'email', 'phone', 'signup_date']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'total_amount', 'currency', 'status']),
        ('exchange_rates', ['currency', 'rate_to_usd', 'date'])
), sizes AS (
    SELECT 'raw_customers' AS table_name, count(*) AS size FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_rates', count(*) FROM raw_rates
    UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
    UNION ALL SELECT 'order_feed', count(*) FROM order_feed
    UNION ALL SELECT 'rate_feed', count(*) FROM rate_feed
), offers AS (
    SELECT table_name, size, list(column_name) AS present, unnest((SELECT list(roles) FROM roles)) AS offer
    FROM sizes JOIN information_schema.columns USING (table_name) GROUP BY table_name, size
)
SELECT table_name, offer.role AS role, list_has_all(present, offer.required) AS accepted,
    array_to_string(list_sort([name FOR name IN offer.required IF name NOT IN present]), ',') AS missing_columns,
    if(accepted, size, NULL) AS row_count
FROM offers
