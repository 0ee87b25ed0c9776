-- uses: parsed_orders
SELECT order_id, currency, code AS clean_currency FROM parsed_orders WHERE NOT from_feed
