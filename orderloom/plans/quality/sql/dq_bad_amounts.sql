-- uses: parsed_orders
SELECT order_id, customer_id, total_amount, currency, status FROM parsed_orders WHERE NOT from_feed AND NOT is_valid
