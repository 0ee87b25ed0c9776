-- uses: parsed_orders
SELECT order_id, customer_id, total_amount, currency
FROM parsed_orders ANTI JOIN raw_customers USING (customer_id) WHERE NOT from_feed
