-- uses: converted_orders
WITH placed AS (
    SELECT usd, 1 AS one, CASE
        WHEN NOT is_valid THEN 'invalid_amount'
        WHEN customer_id IN (SELECT customer_id FROM raw_customers) IS NOT TRUE THEN 'unknown_customer'
        WHEN status IS DISTINCT FROM 'COMPLETED' THEN 'not_completed'
        WHEN fx_rate_source = 'assumed_usd' THEN 'counted_assumed'
        ELSE 'counted' END AS bucket
    FROM converted_orders WHERE NOT from_feed
)
SELECT bucket, count(one) AS order_count,
    CASE WHEN bucket <> 'invalid_amount' THEN coalesce(sum(usd), 0)::DOUBLE END AS usd_total
FROM unnest(['invalid_amount', 'unknown_customer', 'not_completed', 'counted_assumed', 'counted']) buckets(bucket)
LEFT JOIN placed USING (bucket)
GROUP BY bucket
