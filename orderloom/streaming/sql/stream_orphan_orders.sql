WITH pairs AS (
    SELECT order_id, customer_id, min(changed_at) AS order_seen
    FROM order_feed ANTI JOIN raw_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), arrivals AS (
    SELECT customer_id, min(changed_at) AS customer_seen FROM customer_feed GROUP BY ALL
)
SELECT order_id, customer_id, order_seen, customer_seen, CASE
    WHEN customer_seen IS NULL THEN 'orphan'
    WHEN customer_seen <= order_seen THEN 'known'
    WHEN customer_seen <= order_seen + INTERVAL 24 HOUR THEN 'within_day'
    ELSE 'late' END AS verdict
FROM pairs LEFT JOIN arrivals USING (customer_id)
