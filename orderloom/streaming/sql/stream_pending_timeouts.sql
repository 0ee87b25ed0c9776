WITH pending AS (
    SELECT order_id, min(changed_at) AS pending_since FROM order_feed WHERE status = 'PENDING' GROUP BY ALL
)
SELECT order_id, pending_since,
    min(changed_at) FILTER (changed_at >= pending_since AND status IN ('COMPLETED', 'CANCELLED', 'SYSTEM_ERROR'))
        AS settled_at
FROM pending JOIN order_feed USING (order_id) GROUP BY order_id, pending_since
HAVING coalesce(settled_at, (SELECT max(changed_at) FROM order_feed)) > pending_since + INTERVAL 72 HOUR
