-- uses: sales
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id NULLS FIRST, usd_amount)
        AS purchase_number
    FROM sales WHERE customer_id IS NOT NULL
)
SELECT customer_id, purchase_number, order_id, order_time, usd_amount,
    (sum(usd) OVER so_far)::DOUBLE AS running_value_usd, order_day - lag(order_day) OVER so_far AS days_since_previous
FROM numbered WINDOW so_far AS (PARTITION BY customer_id ORDER BY purchase_number)
