-- uses: converted_orders
SELECT changed_at, order_id, customer_id, order_date, total_amount, currency, status, exchange_rate, usd_amount,
    fx_rate_source
FROM converted_orders
WHERE is_valid AND feed_seq IN (
    SELECT min(feed_seq) FROM order_feed
    GROUP BY changed_at, order_id, customer_id, order_date, total_amount, currency, status
)
