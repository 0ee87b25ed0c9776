-- uses: converted_orders
SELECT order_id, customer_id, order_date, total_amount, currency, status, exchange_rate, usd_amount, fx_rate_source
FROM converted_orders WHERE NOT from_feed
