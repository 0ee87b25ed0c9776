-- uses: facts, latest_order_versions
SELECT order_id, customer_id, order_date, total_amount, currency, status, exchange_rate, usd_amount, fx_rate_source,
    if(from_feed, 'feed', 'snapshot') AS origin
FROM (
    SELECT * FROM facts ANTI JOIN order_feed USING (order_id)
    UNION ALL
    SELECT * FROM latest_order_versions WHERE is_valid
)
