-- uses: facts, customer_history
SELECT order_id, f.customer_id, order_time, usd_amount, CASE
    WHEN NOT EXISTS (FROM customer_history h WHERE h.customer_id = f.customer_id) THEN 'no_history'
    WHEN order_time IS NULL THEN 'no_date'
    WHEN version IS NULL THEN 'before_first'
    ELSE 'matched' END AS link, version, email, phone
FROM facts f ASOF LEFT JOIN customer_history v ON v.customer_id = f.customer_id AND order_time >= valid_from
