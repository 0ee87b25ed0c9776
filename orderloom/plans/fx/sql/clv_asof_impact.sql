-- uses: customer_values, fct_orders_asof
WITH compared AS (
    SELECT customer_id, worth, coalesce(sum(usd_amount::DECIMAL(18, 2)) FILTER (status = 'COMPLETED'), 0) AS bridged
    FROM customer_values LEFT JOIN fct_orders_asof USING (customer_id) GROUP BY ALL
)
SELECT customer_id, worth::DOUBLE AS lifetime_value_usd, rank() OVER (ORDER BY worth DESC) AS clv_rank,
    bridged::DOUBLE AS asof_value_usd, rank() OVER (ORDER BY bridged DESC) AS asof_rank,
    (worth - bridged)::DOUBLE AS overstated_usd
FROM compared
