-- uses: parsed_orders
SELECT customer_id, order_time::DATE AS order_day, code AS currency, total_amount,
    count(DISTINCT order_id) AS order_count, min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM parsed_orders
WHERE NOT from_feed AND is_valid AND status = 'COMPLETED' AND customer_id IS NOT NULL AND order_time IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING order_count > 1
