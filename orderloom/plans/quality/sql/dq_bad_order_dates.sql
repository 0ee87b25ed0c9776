-- uses: parsed_orders
SELECT order_id, order_date FROM parsed_orders
WHERE NOT from_feed AND (strftime(order_time, '%Y-%m-%d') = order_date) IS NOT TRUE
